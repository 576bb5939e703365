-- Per zone and statement with any agreement: kept respondents and the share agreeing.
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
