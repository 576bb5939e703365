-- Roster rows once per (parent_uuid, row_index): kept, superseded or orphan, with copies.
WITH r AS (
    SELECT parent_uuid, row_index, any_value(hhid) AS hhid, count(*) AS copies
    FROM hh_appliances GROUP BY parent_uuid, row_index
), subs AS (
    SELECT DISTINCT hhid, submission_uuid, submitted_at FROM households
), ranked AS (
    SELECT submission_uuid,
           row_number() OVER (PARTITION BY hhid ORDER BY submitted_at DESC, submission_uuid DESC) = 1 AS kept
    FROM subs
)
SELECT r.parent_uuid, r.row_index, r.hhid,
       CASE WHEN s.kept THEN 'kept' WHEN s.kept IS NOT NULL THEN 'superseded' ELSE 'orphan' END AS status,
       r.copies
FROM r LEFT JOIN ranked s ON s.submission_uuid = r.parent_uuid
