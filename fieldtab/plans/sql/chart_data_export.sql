-- Rows of each written figure per zone.
SELECT 'supply_hours_histogram' AS figure, zone, count(*) AS rows FROM (
WITH kh AS (
    SELECT * FROM households
    QUALIFY row_number() OVER (PARTITION BY hhid ORDER BY submitted_at DESC, submission_uuid DESC) = 1
), ke AS (
    SELECT * FROM enterprises
    QUALIFY row_number() OVER (PARTITION BY entid ORDER BY submitted_at DESC, submission_uuid DESC) = 1
), stacked AS (
    SELECT 'Household' AS survey, hhid AS respondent_id, zone, eaid, q307_3 AS hours FROM kh
    UNION ALL SELECT 'Enterprise', entid, zone, eaid, q307_3 FROM ke
), v AS (
    SELECT zone, survey, hours FROM stacked WHERE hours IS NOT NULL AND isfinite(hours)
), o AS (
    SELECT 0.25 + floor((min(hours) - 0.25) / 0.5) * 0.5 AS origin, max(hours) AS hi FROM v
), c AS (
    SELECT zone, survey, greatest(CAST(ceil((hours - o.origin) / 0.5) AS BIGINT), 1) AS bin, count(*) AS n
    FROM v, o GROUP BY ALL
), t AS (
    SELECT zone, survey, sum(n) AS total FROM c GROUP BY zone, survey
), g AS (
    SELECT t.zone, t.survey, t.total,
           unnest(range(1, greatest(CAST(ceil((o.hi - o.origin) / 0.5) AS BIGINT), 1) + 1)) AS bin
    FROM t, o
)
SELECT g.zone, g.survey, o.origin + (g.bin - 0.5) * 0.5 AS bin_center, coalesce(c.n, 0) / g.total AS prop
FROM g CROSS JOIN o LEFT JOIN c ON c.zone = g.zone AND c.survey = g.survey AND c.bin = g.bin
) GROUP BY zone
UNION ALL
SELECT 'supply_hours_ecdf' AS figure, zone, count(*) AS rows FROM (
WITH kh AS (
    SELECT * FROM households
    QUALIFY row_number() OVER (PARTITION BY hhid ORDER BY submitted_at DESC, submission_uuid DESC) = 1
), ke AS (
    SELECT * FROM enterprises
    QUALIFY row_number() OVER (PARTITION BY entid ORDER BY submitted_at DESC, submission_uuid DESC) = 1
), stacked AS (
    SELECT 'Household' AS survey, hhid AS respondent_id, zone, eaid, q307_3 AS hours FROM kh
    UNION ALL SELECT 'Enterprise', entid, zone, eaid, q307_3 FROM ke
), c AS (
    SELECT zone, survey, hours, count(*) AS n FROM stacked
    WHERE hours IS NOT NULL AND isfinite(hours) GROUP BY zone, survey, hours
)
SELECT zone, survey, hours,
       sum(n) OVER (PARTITION BY zone, survey ORDER BY hours) / sum(n) OVER (PARTITION BY zone, survey) AS prop
FROM c
) GROUP BY zone
UNION ALL
SELECT 'appliance_ownership' AS figure, zone, count(*) AS rows FROM (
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
) GROUP BY zone
UNION ALL
SELECT 'household_likert' AS figure, zone, count(*) AS rows FROM (
WITH kept AS (
    SELECT * FROM households
    QUALIFY row_number() OVER (PARTITION BY hhid ORDER BY submitted_at DESC, submission_uuid DESC) = 1
), lk AS (
    SELECT DISTINCT name, label FROM choice_lists WHERE survey = 'household' AND list_name = 'likerttrustlist'
), long AS (
    SELECT hhid, zone, 'clean_air' AS item, q604_1 AS code FROM kept
    UNION ALL SELECT hhid, zone, 'light', q604_2 FROM kept
    UNION ALL SELECT hhid, zone, 'temperature', q604_3 FROM kept
    UNION ALL SELECT hhid, zone, 'food_storage', q604_4 FROM kept
    UNION ALL SELECT hhid, zone, 'communication', q604_5 FROM kept
    UNION ALL SELECT hhid, zone, 'digital_media', q604_6 FROM kept
), a AS (
    SELECT long.zone, long.item,
           coalesce(lk.label IN ('Somewhat', 'A great deal'), false) AS agree
    FROM long LEFT JOIN lk ON lk.name = CAST(long.code AS VARCHAR)
)
SELECT zone, item, count(*) AS n, sum(CASE WHEN agree THEN 1 ELSE 0 END) / count(*) AS prop
FROM a GROUP BY zone, item
HAVING sum(CASE WHEN agree THEN 1 ELSE 0 END) > 0
) GROUP BY zone
UNION ALL
SELECT 'enterprise_likert' AS figure, zone, count(*) AS rows FROM (
WITH kept AS (
    SELECT * FROM enterprises
    QUALIFY row_number() OVER (PARTITION BY entid ORDER BY submitted_at DESC, submission_uuid DESC) = 1
), lk AS (
    SELECT DISTINCT name, label FROM choice_lists WHERE survey = 'household' AND list_name = 'likerttrustlist'
), long AS (
    SELECT entid, zone, 'reliable' AS item, q604_1 AS code FROM kept
    UNION ALL SELECT entid, zone, 'affordable', q604_2 FROM kept
    UNION ALL SELECT entid, zone, 'sufficient_power', q604_3 FROM kept
    UNION ALL SELECT entid, zone, 'equipment', q604_4 FROM kept
), a AS (
    SELECT long.zone, long.item,
           coalesce(lk.label IN ('Somewhat', 'A great deal'), false) AS agree
    FROM long LEFT JOIN lk ON lk.name = CAST(long.code AS VARCHAR)
)
SELECT zone, item, count(*) AS n, sum(CASE WHEN agree THEN 1 ELSE 0 END) / count(*) AS prop
FROM a GROUP BY zone, item
HAVING sum(CASE WHEN agree THEN 1 ELSE 0 END) > 0
) GROUP BY zone
