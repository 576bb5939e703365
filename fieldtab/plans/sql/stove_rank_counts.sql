-- Primary and secondary stoves per zone, type and stove, padded for missing types.
WITH kept AS (
    SELECT * FROM households
    QUALIFY row_number() OVER (PARTITION BY hhid ORDER BY submitted_at DESC, submission_uuid DESC) = 1
), r AS (
    SELECT DISTINCT ON (parent_uuid, row_index) * FROM hh_stoves
), u AS (
    SELECT k.hhid, r.row_index, k.zone,
           CASE WHEN r.q502 LIKE '%Kero%' THEN 'Kerosene' ELSE r.q502 END AS stove, r.q502_2 AS minutes
    FROM r JOIN kept k ON k.submission_uuid = r.parent_uuid WHERE r.q502_1 > 0
), s AS (
    SELECT hhid, row_index, zone, stove,
           minutes / nullif(sum(minutes) OVER (PARTITION BY hhid), 0) AS prop
    FROM u
), t AS (
    SELECT *, row_number() OVER (PARTITION BY hhid ORDER BY prop DESC NULLS LAST, row_index) AS rn FROM s
), k2 AS (
    SELECT * FROM t WHERE rn <= 2
), typed AS (
    SELECT *, CASE WHEN prop = (CASE WHEN count(prop) OVER w = count(*) OVER w THEN max(prop) OVER w END)
                   THEN 'Pri' ELSE 'Sec' END AS type
    FROM k2 WINDOW w AS (PARTITION BY hhid)
), pads AS (
    SELECT NULL AS zone, 'Pri' AS type, 'None' AS stove FROM typed GROUP BY hhid
    HAVING count(*) FILTER (WHERE type = 'Pri') = 0
    UNION ALL
    SELECT NULL, 'Sec', 'None' FROM typed GROUP BY hhid HAVING count(*) FILTER (WHERE type = 'Sec') = 0
), counts AS (
    SELECT zone, type, stove, count(*) AS n FROM (
        SELECT zone, type, stove FROM typed UNION ALL SELECT zone, type, stove FROM pads)
    GROUP BY zone, type, stove
)
SELECT zone, type, stove, n FROM counts
