-- Kept households and enterprises per zone and stratum, unknown strata as missing.
WITH kh AS (
    SELECT * FROM households
    QUALIFY row_number() OVER (PARTITION BY hhid ORDER BY submitted_at DESC, submission_uuid DESC) = 1
), ke AS (
    SELECT * FROM enterprises
    QUALIFY row_number() OVER (PARTITION BY entid ORDER BY submitted_at DESC, submission_uuid DESC) = 1
), r AS (
    SELECT zone, eaid, 1 AS h, 0 AS e FROM kh UNION ALL SELECT zone, eaid, 0, 1 FROM ke
), s AS (
    SELECT r.zone, CASE WHEN f.urca_cat IN ('Town', '<1hr to large city', '<1hr to int. city',
                            '<1hr to small city/town+') THEN f.urca_cat END AS strata, r.h, r.e
    FROM r LEFT JOIN enum_areas f ON f.eaid = r.eaid
)
SELECT zone, strata,
       CAST(CASE strata WHEN 'Town' THEN 1 WHEN '<1hr to large city' THEN 2 WHEN '<1hr to int. city' THEN 3
                        WHEN '<1hr to small city/town+' THEN 4 END AS INTEGER) AS strata_rank,
       CAST(sum(h) AS BIGINT) AS households, CAST(sum(e) AS BIGINT) AS enterprises
FROM s GROUP BY zone, strata
