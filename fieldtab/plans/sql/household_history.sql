-- Every distinct household submission with its version and validity interval.
WITH subs AS (
    SELECT DISTINCT hhid, submission_uuid, submitted_at FROM households
)
SELECT hhid, submission_uuid,
       CAST(row_number() OVER (PARTITION BY hhid ORDER BY submitted_at, submission_uuid) AS INTEGER) AS version,
       submitted_at AS valid_from,
       lead(submitted_at) OVER (PARTITION BY hhid ORDER BY submitted_at, submission_uuid) AS valid_to,
       lead(submitted_at) OVER (PARTITION BY hhid ORDER BY submitted_at, submission_uuid) IS NULL AS current
FROM subs
