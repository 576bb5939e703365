-- Kept households with stratum, head's age, aliases, own and community grid flags.
WITH kept AS (
    SELECT * FROM households
    QUALIFY row_number() OVER (PARTITION BY hhid ORDER BY submitted_at DESC, submission_uuid DESC) = 1
), ea AS (
    SELECT zone, eaid,
           max(CASE WHEN coalesce(q301__1 = 1, false) OR coalesce(q302 = 1, false)
                         OR coalesce(q303 = 1, false) THEN 1 ELSE 0 END) AS com_grid
    FROM kept GROUP BY zone, eaid
)
SELECT k.hhid, k.zone, k.eaid,
       CASE WHEN f.urca_cat IN ('Town', '<1hr to large city', '<1hr to int. city',
                                '<1hr to small city/town+') THEN f.urca_cat END AS strata,
       f.urca,
       CASE WHEN k.q104 = 1 THEN k.q106 WHEN k.q104 IS NOT NULL THEN k.q109 END AS agehead,
       k.q201 AS adults, k.q207_1 AS bicycle, k.q207_2 AS motorbike, k.q207_3 AS car,
       k.q212 AS bankcc, k.q215 AS mobmoney, k.q218 AS exp,
       CASE WHEN k.q301__1 = 1 THEN 1 WHEN k.q301__1 IS NOT NULL THEN 0 END AS hh_grid,
       ea.com_grid
FROM kept k
LEFT JOIN enum_areas f ON k.eaid = f.eaid
LEFT JOIN ea ON ea.zone = k.zone AND ea.eaid = k.eaid
