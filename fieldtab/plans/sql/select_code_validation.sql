-- Single-choice answers checked against their lists: answered, unknown and missing counts.
WITH kh AS (
    SELECT * FROM households
    QUALIFY row_number() OVER (PARTITION BY hhid ORDER BY submitted_at DESC, submission_uuid DESC) = 1
), ke AS (
    SELECT * FROM enterprises
    QUALIFY row_number() OVER (PARTITION BY entid ORDER BY submitted_at DESC, submission_uuid DESC) = 1
)
    SELECT 'household' AS survey, 'q302' AS column_name,
           count(q302) AS answered,
           count(*) FILTER (WHERE q302 IS NOT NULL AND CAST(q302 AS VARCHAR) NOT IN
               (SELECT name FROM choice_lists WHERE survey = 'household' AND list_name = 'eleclist')) AS unknown,
           count(*) FILTER (WHERE q302 IS NULL) AS missing
    FROM kh
    UNION ALL
    SELECT 'household' AS survey, 'q303' AS column_name,
           count(q303) AS answered,
           count(*) FILTER (WHERE q303 IS NOT NULL AND CAST(q303 AS VARCHAR) NOT IN
               (SELECT name FROM choice_lists WHERE survey = 'household' AND list_name = 'eleclist')) AS unknown,
           count(*) FILTER (WHERE q303 IS NULL) AS missing
    FROM kh
    UNION ALL
    SELECT 'household' AS survey, 'q604_1' AS column_name,
           count(q604_1) AS answered,
           count(*) FILTER (WHERE q604_1 IS NOT NULL AND CAST(q604_1 AS VARCHAR) NOT IN
               (SELECT name FROM choice_lists WHERE survey = 'household' AND list_name = 'likerttrustlist')) AS unknown,
           count(*) FILTER (WHERE q604_1 IS NULL) AS missing
    FROM kh
    UNION ALL
    SELECT 'household' AS survey, 'q604_2' AS column_name,
           count(q604_2) AS answered,
           count(*) FILTER (WHERE q604_2 IS NOT NULL AND CAST(q604_2 AS VARCHAR) NOT IN
               (SELECT name FROM choice_lists WHERE survey = 'household' AND list_name = 'likerttrustlist')) AS unknown,
           count(*) FILTER (WHERE q604_2 IS NULL) AS missing
    FROM kh
    UNION ALL
    SELECT 'household' AS survey, 'q604_3' AS column_name,
           count(q604_3) AS answered,
           count(*) FILTER (WHERE q604_3 IS NOT NULL AND CAST(q604_3 AS VARCHAR) NOT IN
               (SELECT name FROM choice_lists WHERE survey = 'household' AND list_name = 'likerttrustlist')) AS unknown,
           count(*) FILTER (WHERE q604_3 IS NULL) AS missing
    FROM kh
    UNION ALL
    SELECT 'household' AS survey, 'q604_4' AS column_name,
           count(q604_4) AS answered,
           count(*) FILTER (WHERE q604_4 IS NOT NULL AND CAST(q604_4 AS VARCHAR) NOT IN
               (SELECT name FROM choice_lists WHERE survey = 'household' AND list_name = 'likerttrustlist')) AS unknown,
           count(*) FILTER (WHERE q604_4 IS NULL) AS missing
    FROM kh
    UNION ALL
    SELECT 'household' AS survey, 'q604_5' AS column_name,
           count(q604_5) AS answered,
           count(*) FILTER (WHERE q604_5 IS NOT NULL AND CAST(q604_5 AS VARCHAR) NOT IN
               (SELECT name FROM choice_lists WHERE survey = 'household' AND list_name = 'likerttrustlist')) AS unknown,
           count(*) FILTER (WHERE q604_5 IS NULL) AS missing
    FROM kh
    UNION ALL
    SELECT 'household' AS survey, 'q604_6' AS column_name,
           count(q604_6) AS answered,
           count(*) FILTER (WHERE q604_6 IS NOT NULL AND CAST(q604_6 AS VARCHAR) NOT IN
               (SELECT name FROM choice_lists WHERE survey = 'household' AND list_name = 'likerttrustlist')) AS unknown,
           count(*) FILTER (WHERE q604_6 IS NULL) AS missing
    FROM kh
    UNION ALL
    SELECT 'enterprise' AS survey, 'q302' AS column_name,
           count(q302) AS answered,
           count(*) FILTER (WHERE q302 IS NOT NULL AND CAST(q302 AS VARCHAR) NOT IN
               (SELECT name FROM choice_lists WHERE survey = 'enterprise' AND list_name = 'eleclist')) AS unknown,
           count(*) FILTER (WHERE q302 IS NULL) AS missing
    FROM ke
    UNION ALL
    SELECT 'enterprise' AS survey, 'q303' AS column_name,
           count(q303) AS answered,
           count(*) FILTER (WHERE q303 IS NOT NULL AND CAST(q303 AS VARCHAR) NOT IN
               (SELECT name FROM choice_lists WHERE survey = 'enterprise' AND list_name = 'eleclist')) AS unknown,
           count(*) FILTER (WHERE q303 IS NULL) AS missing
    FROM ke
    UNION ALL
    SELECT 'enterprise' AS survey, 'q604_1' AS column_name,
           count(q604_1) AS answered,
           count(*) FILTER (WHERE q604_1 IS NOT NULL AND CAST(q604_1 AS VARCHAR) NOT IN
               (SELECT name FROM choice_lists WHERE survey = 'enterprise' AND list_name = 'likerttrustlist')) AS unknown,
           count(*) FILTER (WHERE q604_1 IS NULL) AS missing
    FROM ke
    UNION ALL
    SELECT 'enterprise' AS survey, 'q604_2' AS column_name,
           count(q604_2) AS answered,
           count(*) FILTER (WHERE q604_2 IS NOT NULL AND CAST(q604_2 AS VARCHAR) NOT IN
               (SELECT name FROM choice_lists WHERE survey = 'enterprise' AND list_name = 'likerttrustlist')) AS unknown,
           count(*) FILTER (WHERE q604_2 IS NULL) AS missing
    FROM ke
    UNION ALL
    SELECT 'enterprise' AS survey, 'q604_3' AS column_name,
           count(q604_3) AS answered,
           count(*) FILTER (WHERE q604_3 IS NOT NULL AND CAST(q604_3 AS VARCHAR) NOT IN
               (SELECT name FROM choice_lists WHERE survey = 'enterprise' AND list_name = 'likerttrustlist')) AS unknown,
           count(*) FILTER (WHERE q604_3 IS NULL) AS missing
    FROM ke
    UNION ALL
    SELECT 'enterprise' AS survey, 'q604_4' AS column_name,
           count(q604_4) AS answered,
           count(*) FILTER (WHERE q604_4 IS NOT NULL AND CAST(q604_4 AS VARCHAR) NOT IN
               (SELECT name FROM choice_lists WHERE survey = 'enterprise' AND list_name = 'likerttrustlist')) AS unknown,
           count(*) FILTER (WHERE q604_4 IS NULL) AS missing
    FROM ke
