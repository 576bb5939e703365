-- Appliance dummy columns of kept respondents, one decoded row per respondent and column.
WITH kept AS (
    SELECT * FROM enterprises
    QUALIFY row_number() OVER (PARTITION BY entid ORDER BY submitted_at DESC, submission_uuid DESC) = 1
), long AS (
    SELECT * FROM (SELECT entid, zone, COLUMNS('(?i)^(q401|q403)__') FROM kept)
    UNPIVOT INCLUDE NULLS (value FOR col IN (COLUMNS('(?i)^(q401|q403)__')))
), lab AS (
    SELECT DISTINCT CASE list_name WHEN 'genapplist' THEN 'genapp' ELSE 'othapp' END AS block,
           name, label
    FROM choice_lists WHERE survey = 'enterprise' AND list_name IN ('genapplist', 'othapplist')
), d AS (
    SELECT entid, zone,
           CASE WHEN lower(col) LIKE 'q401\_\_%' ESCAPE '\' THEN 'genapp' ELSE 'othapp' END AS block,
           substr(col, strpos(col, '__') + 2) AS code, CAST(value AS INTEGER) AS value
    FROM long
)
SELECT d.entid, d.zone, d.block, d.code, lab.label AS appliance, d.value
FROM d LEFT JOIN lab ON lab.block = d.block AND lab.name = d.code
