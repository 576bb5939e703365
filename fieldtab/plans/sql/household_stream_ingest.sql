-- The latest submission of every respondent, as the streamed current table holds it.
SELECT hhid, submission_uuid, submitted_at, zone, eaid FROM households
QUALIFY row_number() OVER (PARTITION BY hhid ORDER BY submitted_at DESC, submission_uuid DESC) = 1
