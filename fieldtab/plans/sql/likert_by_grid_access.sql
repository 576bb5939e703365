-- Agreement per zone, own grid connection and statement, households with unknown grid left out.
WITH kept AS (
    SELECT *, CASE WHEN q301__1 = 1 THEN 1 ELSE 0 END AS hh_grid FROM (
    SELECT * FROM households
    QUALIFY row_number() OVER (PARTITION BY hhid ORDER BY submitted_at DESC, submission_uuid DESC) = 1
    ) WHERE q301__1 IS NOT NULL
), lk AS (
    SELECT DISTINCT name, label FROM choice_lists WHERE survey = 'household' AND list_name = 'likerttrustlist'
), long AS (
    SELECT hhid, zone, hh_grid, 'clean_air' AS item, q604_1 AS code FROM kept
    UNION ALL SELECT hhid, zone, hh_grid, 'light', q604_2 FROM kept
    UNION ALL SELECT hhid, zone, hh_grid, 'temperature', q604_3 FROM kept
    UNION ALL SELECT hhid, zone, hh_grid, 'food_storage', q604_4 FROM kept
    UNION ALL SELECT hhid, zone, hh_grid, 'communication', q604_5 FROM kept
    UNION ALL SELECT hhid, zone, hh_grid, 'digital_media', q604_6 FROM kept
), a AS (
    SELECT long.zone, long.hh_grid, long.item,
           coalesce(lk.label IN ('Somewhat', 'A great deal'), false) AS agree
    FROM long LEFT JOIN lk ON lk.name = CAST(long.code AS VARCHAR)
)
SELECT zone, CAST(hh_grid AS INTEGER) AS hh_grid, item, count(*) AS n,
       CAST(sum(CASE WHEN agree THEN 1 ELSE 0 END) AS BIGINT) AS agree,
       sum(CASE WHEN agree THEN 1 ELSE 0 END) / count(*) AS prop
FROM a GROUP BY zone, hh_grid, item
