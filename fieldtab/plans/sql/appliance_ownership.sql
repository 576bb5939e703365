-- Share owning each appliance per zone and survey, ranked by the first zone's median share.
WITH kh AS (
    SELECT * FROM households
    QUALIFY row_number() OVER (PARTITION BY hhid ORDER BY submitted_at DESC, submission_uuid DESC) = 1
), ke AS (
    SELECT * FROM enterprises
    QUALIFY row_number() OVER (PARTITION BY entid ORDER BY submitted_at DESC, submission_uuid DESC) = 1
), hl AS (
    SELECT * FROM (SELECT zone, COLUMNS('(?i)^(q402|q404)__') FROM kh)
    UNPIVOT INCLUDE NULLS (v FOR col IN (COLUMNS('(?i)^(q402|q404)__')))
), el AS (
    SELECT * FROM (SELECT zone, COLUMNS('(?i)^(q401|q403)__') FROM ke)
    UNPIVOT INCLUDE NULLS (v FOR col IN (COLUMNS('(?i)^(q401|q403)__')))
), long AS (
    SELECT 'household' AS s, 'Household' AS survey, zone,
           CASE WHEN lower(col) LIKE 'q402%' THEN 'genapplist' ELSE 'othapplist' END AS list_name,
           substr(col, strpos(col, '__') + 2) AS code, v FROM hl
    UNION ALL
    SELECT 'enterprise', 'Enterprise', zone,
           CASE WHEN lower(col) LIKE 'q401%' THEN 'genapplist' ELSE 'othapplist' END,
           substr(col, strpos(col, '__') + 2), v FROM el
), props AS (
    SELECT s, survey, zone, list_name, code,
           CASE WHEN count(v) = count(*) THEN avg(v) END AS prop
    FROM long WHERE NOT (list_name = 'othapplist' AND code = '0')
    GROUP BY s, survey, zone, list_name, code
), lab AS (
    SELECT DISTINCT survey, list_name, name, label FROM choice_lists
), named AS (
    SELECT p.zone, p.survey,
           CASE l.label
               WHEN 'Home thermal appliances (e.g., Kettle, Iron)' THEN '(Kettle, Iron, etc.)'
               WHEN 'Home mechanical appliances (e.g., Mixer, Blender)' THEN '(Mixer, Blender, etc.)'
               ELSE l.label END AS appliance,
           p.prop
    FROM props p LEFT JOIN lab l ON l.survey = p.s AND l.list_name = p.list_name AND l.name = p.code
), med AS (
    SELECT appliance, CASE WHEN count(prop) = count(*) THEN median(prop) END AS m
    FROM named WHERE zone = (SELECT min(zone) FROM named) GROUP BY appliance
), ranks AS (
    SELECT a.appliance,
           CAST(row_number() OVER (ORDER BY med.m DESC NULLS LAST, a.appliance ASC NULLS LAST) AS INTEGER) AS appliance_rank
    FROM (SELECT DISTINCT appliance FROM named) a
    LEFT JOIN med ON med.appliance IS NOT DISTINCT FROM a.appliance
)
SELECT n.zone, n.survey, n.appliance, n.prop, r.appliance_rank
FROM named n JOIN ranks r ON r.appliance IS NOT DISTINCT FROM n.appliance
