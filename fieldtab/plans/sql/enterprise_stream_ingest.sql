-- The latest submission of every respondent, as the streamed current table holds it.
SELECT entid, submission_uuid, submitted_at, zone, eaid FROM enterprises
QUALIFY row_number() OVER (PARTITION BY entid ORDER BY submitted_at DESC, submission_uuid DESC) = 1
