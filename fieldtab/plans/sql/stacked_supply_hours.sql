-- Kept households and enterprises stacked with stratum label and grid hours.
WITH kh AS (
    SELECT * FROM households
    QUALIFY row_number() OVER (PARTITION BY hhid ORDER BY submitted_at DESC, submission_uuid DESC) = 1
), ke AS (
    SELECT * FROM enterprises
    QUALIFY row_number() OVER (PARTITION BY entid ORDER BY submitted_at DESC, submission_uuid DESC) = 1
), stacked AS (
    SELECT 'Household' AS survey, hhid AS respondent_id, zone, eaid, q307_3 AS hours FROM kh
    UNION ALL SELECT 'Enterprise', entid, zone, eaid, q307_3 FROM ke
)
SELECT s.survey, s.respondent_id, s.zone, s.eaid, e.urca_cat AS strata, s.hours
FROM stacked s LEFT JOIN enum_areas e ON e.eaid = s.eaid
