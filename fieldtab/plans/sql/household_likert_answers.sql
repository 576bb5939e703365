-- One row per kept respondent and statement: code, household likert label, agreement.
WITH kept AS (
    SELECT * FROM households
    QUALIFY row_number() OVER (PARTITION BY hhid ORDER BY submitted_at DESC, submission_uuid DESC) = 1
), lk AS (
    SELECT DISTINCT name, label FROM choice_lists WHERE survey = 'household' AND list_name = 'likerttrustlist'
), long AS (
    SELECT hhid, zone, 'clean_air' AS item, q604_1 AS code FROM kept
    UNION ALL SELECT hhid, zone, 'light', q604_2 FROM kept
    UNION ALL SELECT hhid, zone, 'temperature', q604_3 FROM kept
    UNION ALL SELECT hhid, zone, 'food_storage', q604_4 FROM kept
    UNION ALL SELECT hhid, zone, 'communication', q604_5 FROM kept
    UNION ALL SELECT hhid, zone, 'digital_media', q604_6 FROM kept
)
SELECT long.hhid, long.zone, long.item, long.code, lk.label,
       coalesce(lk.label IN ('Somewhat', 'A great deal'), false) AS agree
FROM long LEFT JOIN lk ON lk.name = CAST(long.code AS VARCHAR)
