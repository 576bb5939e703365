-- Per zone and appliance code: owning households, units, total and mean daily kWh.
WITH kept AS (
    SELECT * FROM households
    QUALIFY row_number() OVER (PARTITION BY hhid ORDER BY submitted_at DESC, submission_uuid DESC) = 1
), r AS (
    SELECT DISTINCT ON (parent_uuid, row_index) * FROM hh_appliances
), o AS (
    SELECT k.zone, CAST(r.q405 AS VARCHAR) AS code, k.hhid, sum(r.q405_1) AS units,
           sum(r.q405_1 * r.q405_2 * r.q405_3 / 1000) AS kwh
    FROM r JOIN kept k ON k.submission_uuid = r.parent_uuid
    WHERE r.q405_1 IS NULL OR r.q405_1 <> 0
    GROUP BY ALL
), l AS (
    SELECT DISTINCT name, label FROM choice_lists WHERE survey = 'household' AND list_name = 'genapplist'
)
SELECT o.zone, o.code, l.label AS appliance, count(*) AS households, CAST(sum(o.units) AS BIGINT) AS units,
       sum(o.kwh) AS kwh_total, avg(o.kwh) AS kwh_mean
FROM o LEFT JOIN l ON l.name = o.code
GROUP BY o.zone, o.code, l.label
