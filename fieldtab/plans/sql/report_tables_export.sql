-- Rows and columns (row_order included) of each written report table.
SELECT 'household_profile' AS report, count(*) AS rows, CAST(5 AS INTEGER) AS columns FROM (
WITH kept AS (
    SELECT * FROM households
    QUALIFY row_number() OVER (PARTITION BY hhid ORDER BY submitted_at DESC, submission_uuid DESC) = 1
), v AS (
    SELECT zone, 'agehead' AS variable, 'Age of household head' AS label, 1 AS row_order,
           CAST(CASE WHEN q104 = 1 THEN q106 WHEN q104 IS NOT NULL THEN q109 END AS DOUBLE) AS x FROM kept
    UNION ALL SELECT zone, 'adults', 'Household adults', 2, q201 FROM kept
    UNION ALL SELECT zone, 'bicycle', 'Number of bicycles', 3, q207_1 FROM kept
    UNION ALL SELECT zone, 'motorbike', 'Number of motorbikes', 4, q207_2 FROM kept
    UNION ALL SELECT zone, 'car', 'Number of cars', 5, q207_3 FROM kept
    UNION ALL SELECT zone, 'bankcc', 'Share using Bank', 6, q212 FROM kept
    UNION ALL SELECT zone, 'mobmoney', 'Share using Mobile Money', 7, q215 FROM kept
    UNION ALL SELECT zone, 'exp', 'Weekly (non-energy) expenditures', 8, q218 FROM kept
)
SELECT zone, variable, label, CAST(row_order AS INTEGER) AS row_order,
       round_even(avg(x) * 100, 0) / 100 AS mean
FROM v GROUP BY zone, variable, label, row_order
)
UNION ALL
SELECT 'enterprise_profile' AS report, count(*) AS rows, CAST(5 AS INTEGER) AS columns FROM (
WITH kept AS (
    SELECT * FROM enterprises
    QUALIFY row_number() OVER (PARTITION BY entid ORDER BY submitted_at DESC, submission_uuid DESC) = 1
), v AS (
    SELECT zone, 'ageowner' AS variable, 'Age of owner' AS label, 1 AS row_order, CAST(q213_2 AS DOUBLE) AS x FROM kept
    UNION ALL SELECT zone, 'ownerfemale', 'Female owner', 2, q213_1 FROM kept
    UNION ALL SELECT zone, 'bicycle', 'Number of bicycles', 3, q209_1 FROM kept
    UNION ALL SELECT zone, 'motorbike', 'Number of motorbikes', 4, q209_2 FROM kept
    UNION ALL SELECT zone, 'car', 'Number of cars', 5, q209_3 FROM kept
    UNION ALL SELECT zone, 'bankacc', 'Share using Bank', 6, q214 FROM kept
    UNION ALL SELECT zone, 'mobmoney', 'Share using Mobile Money', 7, q217 FROM kept
    UNION ALL SELECT zone, 'assets', 'Total assets', 8, q210 FROM kept
    UNION ALL SELECT zone, 'fte', 'Full-time employees', 9, q211 FROM kept
    UNION ALL SELECT zone, 'salaries', 'Monthly salaries', 10, q212 FROM kept
)
SELECT zone, variable, label, CAST(row_order AS INTEGER) AS row_order,
       round_even(avg(x) * 100, 0) / 100 AS mean
FROM v GROUP BY zone, variable, label, row_order
)
UNION ALL
SELECT 'access_summary' AS report, count(*) AS rows, CAST(5 AS INTEGER) AS columns FROM (
WITH kept AS (
    SELECT * FROM households
    QUALIFY row_number() OVER (PARTITION BY hhid ORDER BY submitted_at DESC, submission_uuid DESC) = 1
), ea AS (
    SELECT zone, eaid,
           max(CASE WHEN coalesce(q301__1 = 1, false) OR coalesce(q302 = 1, false)
                         OR coalesce(q303 = 1, false) THEN 1 ELSE 0 END) AS com_grid
    FROM kept GROUP BY zone, eaid
), comm AS (
    SELECT k.zone, avg(ea.com_grid) AS share FROM kept k JOIN ea ON ea.zone = k.zone AND ea.eaid = k.eaid
    GROUP BY k.zone
), ll AS (
    SELECT label, min(position) AS position FROM (
        SELECT DISTINCT name, label, position FROM choice_lists
        WHERE survey = 'household' AND list_name = 'lightlist') GROUP BY label
), lln AS (
    SELECT DISTINCT name, label FROM choice_lists WHERE survey = 'household' AND list_name = 'lightlist'
), t AS (
    SELECT hhid, zone, unnest(coalesce(string_split(q301, ' '), [NULL])) AS token FROM kept
), lab AS (
    SELECT t.hhid, t.zone, lln.label FROM t LEFT JOIN lln ON lln.name = t.token
), z AS (
    SELECT zone, count(*) AS h FROM kept GROUP BY zone
), labels AS (SELECT DISTINCT label FROM lab
), st AS (
    SELECT zone, label, count(*) AS m, count(DISTINCT hhid) AS s FROM lab GROUP BY zone, label
), sh AS (
    SELECT z.zone, labels.label,
           coalesce(st.m, 0) / (z.h - coalesce(st.s, 0) + coalesce(st.m, 0)) AS share
    FROM z CROSS JOIN labels
    LEFT JOIN st ON st.zone = z.zone AND st.label IS NOT DISTINCT FROM labels.label
), lumped AS (
    SELECT sh.zone,
           CASE WHEN ll.position <= 7 THEN sh.label ELSE 'Other' END AS access,
           CASE WHEN ll.position <= 7 THEN ll.position ELSE 8 END AS pos, sh.share
    FROM sh LEFT JOIN ll ON ll.label = sh.label
), rows AS (
    SELECT 'Community-level' AS section, 'National grid connection' AS access, zone, share, 0 AS pos FROM comm
    UNION ALL
    SELECT 'Household-level', access, zone, sum(share), pos FROM lumped GROUP BY zone, access, pos
)
SELECT section, access, zone, printf('%d%%', CAST(round_even(share * 100, 0) AS BIGINT)) AS share,
       CAST(dense_rank() OVER (ORDER BY pos) AS INTEGER) AS row_order
FROM rows
)
UNION ALL
SELECT 'household_supply_ranks' AS report, count(*) AS rows, CAST(6 AS INTEGER) AS columns FROM (
WITH kept AS (
    SELECT * FROM households
    QUALIFY row_number() OVER (PARTITION BY hhid ORDER BY submitted_at DESC, submission_uuid DESC) = 1
), el AS (
    SELECT DISTINCT name, label, position FROM choice_lists
    WHERE survey = 'household' AND list_name = 'eleclist'
), ll AS (
    SELECT DISTINCT name, label FROM choice_lists
    WHERE survey = 'household' AND list_name = 'lightlist'
), r AS (
    SELECT zone, q302, q303,
           list_min(list_filter(
               list_transform(list_filter(string_split(q301, ' '),
                                          lambda t: regexp_full_match(t, '[+-]?[0-9]+')),
                              lambda t: TRY_CAST(t AS INTEGER)),
               lambda v: v IS NOT NULL AND v IS DISTINCT FROM q302 AND v IS DISTINCT FROM q303)) AS ter_code
    FROM kept
), d AS (
    SELECT r.zone, coalesce(p.label, 'None') AS pri, coalesce(s.label, 'None') AS sec,
           coalesce(t.label, 'None') AS ter
    FROM r
    LEFT JOIN el p ON p.name = CAST(r.q302 AS VARCHAR)
    LEFT JOIN el s ON s.name = CAST(r.q303 AS VARCHAR)
    LEFT JOIN ll t ON t.name = CAST(r.ter_code AS VARCHAR)
), k AS (
    SELECT zone,
           CASE WHEN pri IN ('National grid connection', 'Electric generator', 'Rechargeable battery', 'Dry cell battery / torch', 'None', 'Don''t know') THEN pri ELSE 'Other' END AS pri,
           CASE WHEN sec IN ('National grid connection', 'Electric generator', 'Rechargeable battery', 'Dry cell battery / torch', 'None', 'Don''t know') THEN sec ELSE 'Other' END AS sec,
           CASE WHEN ter IN ('National grid connection', 'Electric generator', 'Rechargeable battery', 'Dry cell battery / torch', 'None', 'Don''t know') THEN ter ELSE 'Other' END AS ter
    FROM d
), long AS (
    SELECT zone, 'pri' AS rank, pri AS source FROM k
    UNION ALL SELECT zone, 'sec', sec FROM k
    UNION ALL SELECT zone, 'ter', ter FROM k
), c AS (
    SELECT zone, rank, source, count(*) AS n FROM long GROUP BY zone, rank, source
), s AS (
    SELECT zone, rank, source,
           printf('%.1f%%', round_even((n / sum(n) OVER (PARTITION BY zone, rank)) * 1000.0, 0) / 10) AS share
    FROM c
), w AS (
    SELECT zone, source,
           coalesce(max(share) FILTER (WHERE rank = 'pri'), '0%') AS pri,
           coalesce(max(share) FILTER (WHERE rank = 'sec'), '0%') AS sec,
           coalesce(max(share) FILTER (WHERE rank = 'ter'), '0%') AS ter
    FROM s GROUP BY zone, source
)
SELECT w.zone, w.source, w.pri, w.sec, w.ter,
       CAST(row_number() OVER (ORDER BY w.zone, o.position) AS INTEGER) AS row_order
FROM w
JOIN (SELECT label, min(position) AS position FROM el GROUP BY label) o ON o.label = w.source
WHERE w.source <> 'None'
)
UNION ALL
SELECT 'enterprise_supply_ranks' AS report, count(*) AS rows, CAST(6 AS INTEGER) AS columns FROM (
WITH kept AS (
    SELECT * FROM enterprises
    QUALIFY row_number() OVER (PARTITION BY entid ORDER BY submitted_at DESC, submission_uuid DESC) = 1
), el AS (
    SELECT DISTINCT name, label, position FROM choice_lists
    WHERE survey = 'enterprise' AND list_name = 'eleclist'
), ll AS (
    SELECT DISTINCT name, label FROM choice_lists
    WHERE survey = 'enterprise' AND list_name = 'lightlist'
), r AS (
    SELECT zone, q302, q303,
           list_min(list_filter(
               list_transform(list_filter(string_split(q301, ' '),
                                          lambda t: regexp_full_match(t, '[+-]?[0-9]+')),
                              lambda t: TRY_CAST(t AS INTEGER)),
               lambda v: v IS NOT NULL AND v IS DISTINCT FROM q302 AND v IS DISTINCT FROM q303)) AS ter_code
    FROM kept
), d AS (
    SELECT r.zone, coalesce(p.label, 'None') AS pri, coalesce(s.label, 'None') AS sec,
           coalesce(t.label, 'None') AS ter
    FROM r
    LEFT JOIN el p ON p.name = CAST(r.q302 AS VARCHAR)
    LEFT JOIN el s ON s.name = CAST(r.q303 AS VARCHAR)
    LEFT JOIN ll t ON t.name = CAST(r.ter_code AS VARCHAR)
), k AS (
    SELECT zone,
           CASE WHEN pri IN ('National grid connection', 'Electric generator', 'Rechargeable battery', 'Dry cell battery / torch', 'None') THEN pri ELSE 'Other' END AS pri,
           CASE WHEN sec IN ('National grid connection', 'Electric generator', 'Rechargeable battery', 'Dry cell battery / torch', 'None') THEN sec ELSE 'Other' END AS sec,
           CASE WHEN ter IN ('National grid connection', 'Electric generator', 'Rechargeable battery', 'Dry cell battery / torch', 'None') THEN ter ELSE 'Other' END AS ter
    FROM d
), long AS (
    SELECT zone, 'pri' AS rank, pri AS source FROM k
    UNION ALL SELECT zone, 'sec', sec FROM k
    UNION ALL SELECT zone, 'ter', ter FROM k
), c AS (
    SELECT zone, rank, source, count(*) AS n FROM long GROUP BY zone, rank, source
), s AS (
    SELECT zone, rank, source,
           printf('%.1f%%', round_even((n / sum(n) OVER (PARTITION BY zone, rank)) * 1000.0, 0) / 10) AS share
    FROM c
), w AS (
    SELECT zone, source,
           coalesce(max(share) FILTER (WHERE rank = 'pri'), '0%') AS pri,
           coalesce(max(share) FILTER (WHERE rank = 'sec'), '0%') AS sec,
           coalesce(max(share) FILTER (WHERE rank = 'ter'), '0%') AS ter
    FROM s GROUP BY zone, source
)
SELECT w.zone, w.source, w.pri, w.sec, w.ter,
       CAST(row_number() OVER (ORDER BY w.zone, o.position) AS INTEGER) AS row_order
FROM w
JOIN (SELECT label, min(position) AS position FROM el GROUP BY label) o ON o.label = w.source
WHERE w.source <> 'None'
)
UNION ALL
SELECT 'stove_ranks' AS report, count(*) AS rows, CAST(5 AS INTEGER) AS columns FROM (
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
), sh AS (
    SELECT zone, type, stove,
           printf('%.1f%%', round_even((n / sum(n) OVER (PARTITION BY zone, type)) * 1000.0, 0) / 10) AS share
    FROM counts
), shown AS (
    SELECT *, CASE regexp_replace(stove, ' stove', '')
                  WHEN 'Electric cooking' THEN 'Electric' WHEN 'LPG' THEN 'LPG'
                  WHEN 'Biogas' THEN 'Biogas' WHEN 'Kerosene' THEN 'Kerosene'
                  WHEN 'Solid-fuel' THEN 'Biomass' END AS display
    FROM sh
)
SELECT zone, display AS stove, max(share) FILTER (WHERE type = 'Pri') AS pri,
       max(share) FILTER (WHERE type = 'Sec') AS sec
FROM shown WHERE display IS NOT NULL GROUP BY zone, stove, display
)
