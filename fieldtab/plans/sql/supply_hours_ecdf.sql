-- Share of each zone and survey's respondents at or below each distinct value of grid hours.
WITH kh AS (
    SELECT * FROM households
    QUALIFY row_number() OVER (PARTITION BY hhid ORDER BY submitted_at DESC, submission_uuid DESC) = 1
), ke AS (
    SELECT * FROM enterprises
    QUALIFY row_number() OVER (PARTITION BY entid ORDER BY submitted_at DESC, submission_uuid DESC) = 1
), stacked AS (
    SELECT 'Household' AS survey, hhid AS respondent_id, zone, eaid, q307_3 AS hours FROM kh
    UNION ALL SELECT 'Enterprise', entid, zone, eaid, q307_3 FROM ke
), c AS (
    SELECT zone, survey, hours, count(*) AS n FROM stacked
    WHERE hours IS NOT NULL AND isfinite(hours) GROUP BY zone, survey, hours
)
SELECT zone, survey, hours,
       sum(n) OVER (PARTITION BY zone, survey ORDER BY hours) / sum(n) OVER (PARTITION BY zone, survey) AS prop
FROM c
