-- Grid hours per survey, zone and stratum, the 99 sentinel and nulls left out.
WITH kh AS (
    SELECT * FROM households
    QUALIFY row_number() OVER (PARTITION BY hhid ORDER BY submitted_at DESC, submission_uuid DESC) = 1
), ke AS (
    SELECT * FROM enterprises
    QUALIFY row_number() OVER (PARTITION BY entid ORDER BY submitted_at DESC, submission_uuid DESC) = 1
), stacked AS (
    SELECT 'Household' AS survey, hhid AS respondent_id, zone, eaid, q307_3 AS hours FROM kh
    UNION ALL SELECT 'Enterprise', entid, zone, eaid, q307_3 FROM ke
), j AS (
    SELECT s.*, e.urca_cat AS strata FROM stacked s LEFT JOIN enum_areas e ON e.eaid = s.eaid
)
SELECT survey, zone, strata, count(*) AS respondents,
       count(*) FILTER (WHERE hours IS NOT NULL AND hours <> 99) AS answered,
       avg(hours) FILTER (WHERE hours IS NOT NULL AND hours <> 99) AS mean,
       median(hours) FILTER (WHERE hours IS NOT NULL AND hours <> 99) AS median
FROM j GROUP BY survey, zone, strata
