-- Roster rows of each household's kept submission, counted per roster and household.
WITH kept AS (
    SELECT hhid, submission_uuid FROM households
    QUALIFY row_number() OVER (PARTITION BY hhid ORDER BY submitted_at DESC, submission_uuid DESC) = 1
), r AS (
    SELECT DISTINCT 'stoves' AS roster, parent_uuid, row_index FROM hh_stoves
    UNION ALL
    SELECT DISTINCT 'appliances', parent_uuid, row_index FROM hh_appliances
)
SELECT r.roster, k.hhid, r.parent_uuid, count(*) AS rows
FROM r JOIN kept k ON k.submission_uuid = r.parent_uuid
GROUP BY r.roster, k.hhid, r.parent_uuid
