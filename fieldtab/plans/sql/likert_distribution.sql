-- Per zone, statement and answer label (missing included): households and share of the zone.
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
), z AS (SELECT zone, count(*) AS h FROM kept GROUP BY zone)
SELECT long.zone, long.item, lk.label, count(*) AS n, count(*) / any_value(z.h) AS prop
FROM long LEFT JOIN lk ON lk.name = CAST(long.code AS VARCHAR) JOIN z ON z.zone = long.zone
GROUP BY long.zone, long.item, lk.label
