-- One row per distinct submission: kept or superseded, EA known, number of identical copies.
WITH subs AS (
    SELECT submission_uuid, any_value(entid) AS entid, any_value(submitted_at) AS submitted_at,
           any_value(eaid) AS eaid, count(*) AS copies
    FROM enterprises GROUP BY submission_uuid
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY entid ORDER BY submitted_at DESC, submission_uuid DESC) AS rn
    FROM subs
)
SELECT submission_uuid, entid, submitted_at,
       CASE WHEN rn = 1 THEN 'kept' ELSE 'superseded' END AS status,
       eaid IN (SELECT eaid FROM enum_areas) AS ea_known, copies
FROM ranked
