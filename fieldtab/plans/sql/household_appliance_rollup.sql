-- Household ownership of general appliances at state, zone and whole-sample level.
WITH kept AS (
    SELECT * FROM households
    QUALIFY row_number() OVER (PARTITION BY hhid ORDER BY submitted_at DESC, submission_uuid DESC) = 1
), long AS (
    SELECT * FROM (SELECT zone, state, COLUMNS('(?i)^q402__') FROM kept)
    UNPIVOT INCLUDE NULLS (v FOR col IN (COLUMNS('(?i)^q402__')))
), lab AS (
    SELECT DISTINCT name, label FROM choice_lists WHERE survey = 'household' AND list_name = 'genapplist'
), d AS (
    SELECT zone, state, lab.label AS appliance, v
    FROM long LEFT JOIN lab ON lab.name = substr(col, strpos(col, '__') + 2)
)
SELECT CASE grouping(zone, state) WHEN 0 THEN 'state' WHEN 1 THEN 'zone' ELSE 'all' END AS level,
       zone, state, appliance, count(v) AS respondents,
       count(*) FILTER (WHERE v = 1) AS owners,
       count(*) FILTER (WHERE v = 1) / nullif(count(v), 0) AS share
FROM d GROUP BY GROUPING SETS ((zone, state, appliance), (zone, appliance), (appliance))
