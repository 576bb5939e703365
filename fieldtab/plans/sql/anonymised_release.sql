-- Respondents and roster rows of kept submissions per zone.
WITH hh AS (
    SELECT * FROM households
    QUALIFY row_number() OVER (PARTITION BY hhid ORDER BY submitted_at DESC, submission_uuid DESC) = 1
), ent AS (
    SELECT * FROM enterprises
    QUALIFY row_number() OVER (PARTITION BY entid ORDER BY submitted_at DESC, submission_uuid DESC) = 1
), rows AS (
    SELECT zone, 'h' AS kind FROM hh
    UNION ALL SELECT zone, 'e' FROM ent
    UNION ALL SELECT hh.zone, 's' FROM (SELECT DISTINCT parent_uuid, row_index FROM hh_stoves) r JOIN hh ON parent_uuid = submission_uuid
    UNION ALL SELECT hh.zone, 'a' FROM (SELECT DISTINCT parent_uuid, row_index FROM hh_appliances) r JOIN hh ON parent_uuid = submission_uuid
)
SELECT zone, count(*) FILTER (kind = 'h') AS households, count(*) FILTER (kind = 'e') AS enterprises,
       count(*) FILTER (kind = 's') AS stoves, count(*) FILTER (kind = 'a') AS appliances
FROM rows GROUP BY zone
