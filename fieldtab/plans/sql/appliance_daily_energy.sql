-- Per zone: kept households, those with roster rows, mean and max of daily appliance kWh.
WITH kept AS (
    SELECT * FROM households
    QUALIFY row_number() OVER (PARTITION BY hhid ORDER BY submitted_at DESC, submission_uuid DESC) = 1
), r AS (
    SELECT DISTINCT ON (parent_uuid, row_index) * FROM hh_appliances
), e AS (
    SELECT k.hhid, sum(r.q405_1 * r.q405_2 * r.q405_3 / 1000) AS kwh
    FROM r JOIN kept k ON k.submission_uuid = r.parent_uuid GROUP BY k.hhid
)
SELECT k.zone, count(*) AS households, count(e.hhid) AS with_roster, avg(e.kwh) AS kwh_mean,
       max(e.kwh) AS kwh_max
FROM kept k LEFT JOIN e ON e.hhid = k.hhid GROUP BY k.zone
