-- Kept households breaking each range rule (a missing value never breaks one).
WITH kept AS (
    SELECT * FROM households
    QUALIFY row_number() OVER (PARTITION BY hhid ORDER BY submitted_at DESC, submission_uuid DESC) = 1
)
SELECT rule, broken FROM (
    SELECT 1 AS o, 'age_range' AS rule, count(*) FILTER (WHERE NOT q106 BETWEEN 10 AND 110 OR NOT q109 BETWEEN 10 AND 110) AS broken FROM kept
    UNION ALL SELECT 2, 'adults_range', count(*) FILTER (WHERE NOT q201 BETWEEN 1 AND 50) FROM kept
    UNION ALL SELECT 3, 'spend_negative', count(*) FILTER (WHERE q218 < 0 AND q218 <> -99) FROM kept
    UNION ALL SELECT 4, 'hours_range', count(*) FILTER (WHERE NOT q307_3 BETWEEN 0 AND 24 AND q307_3 <> 99) FROM kept
    UNION ALL SELECT 5, 'gps_range', count(*) FILTER (WHERE NOT gps_latitude BETWEEN -90 AND 90 OR NOT gps_longitude BETWEEN -180 AND 180) FROM kept
    UNION ALL SELECT 6, 'times', count(*) FILTER (WHERE interview_end < interview_start OR submitted_at < interview_start) FROM kept
)
