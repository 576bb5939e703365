-- Select answers whose value the question's choice list does not define, per survey.
WITH kh AS (
    SELECT * FROM households
    QUALIFY row_number() OVER (PARTITION BY hhid ORDER BY submitted_at DESC, submission_uuid DESC) = 1
), ke AS (
    SELECT * FROM enterprises
    QUALIFY row_number() OVER (PARTITION BY entid ORDER BY submitted_at DESC, submission_uuid DESC) = 1
), q AS (
    SELECT DISTINCT survey, name, qtype, list_name FROM codebooks
    WHERE qtype IN ('select_one', 'select_multiple')
), hv AS (
    SELECT 'household' AS survey, hhid AS id, 'q212' AS question, CAST(q212 AS VARCHAR) AS value FROM kh
    UNION ALL SELECT 'household', hhid, 'q215', CAST(q215 AS VARCHAR) FROM kh
    UNION ALL SELECT 'household', hhid, 'q302', CAST(q302 AS VARCHAR) FROM kh
    UNION ALL SELECT 'household', hhid, 'q303', CAST(q303 AS VARCHAR) FROM kh
    UNION ALL SELECT 'household', hhid, 'q301', unnest(string_split(q301, ' ')) FROM kh
    UNION ALL SELECT 'household', hhid, 'q604_1', CAST(q604_1 AS VARCHAR) FROM kh
    UNION ALL SELECT 'household', hhid, 'q604_2', CAST(q604_2 AS VARCHAR) FROM kh
    UNION ALL SELECT 'household', hhid, 'q604_3', CAST(q604_3 AS VARCHAR) FROM kh
    UNION ALL SELECT 'household', hhid, 'q604_4', CAST(q604_4 AS VARCHAR) FROM kh
    UNION ALL SELECT 'household', hhid, 'q604_5', CAST(q604_5 AS VARCHAR) FROM kh
    UNION ALL SELECT 'household', hhid, 'q604_6', CAST(q604_6 AS VARCHAR) FROM kh
    UNION ALL SELECT 'enterprise', entid, 'q213_1', CAST(q213_1 AS VARCHAR) FROM ke
    UNION ALL SELECT 'enterprise', entid, 'q214', CAST(q214 AS VARCHAR) FROM ke
    UNION ALL SELECT 'enterprise', entid, 'q217', CAST(q217 AS VARCHAR) FROM ke
    UNION ALL SELECT 'enterprise', entid, 'q302', CAST(q302 AS VARCHAR) FROM ke
    UNION ALL SELECT 'enterprise', entid, 'q303', CAST(q303 AS VARCHAR) FROM ke
    UNION ALL SELECT 'enterprise', entid, 'q301', unnest(string_split(q301, ' ')) FROM ke
    UNION ALL SELECT 'enterprise', entid, 'q604_1', CAST(q604_1 AS VARCHAR) FROM ke
    UNION ALL SELECT 'enterprise', entid, 'q604_2', CAST(q604_2 AS VARCHAR) FROM ke
    UNION ALL SELECT 'enterprise', entid, 'q604_3', CAST(q604_3 AS VARCHAR) FROM ke
    UNION ALL SELECT 'enterprise', entid, 'q604_4', CAST(q604_4 AS VARCHAR) FROM ke
), v AS (
    SELECT hv.*, q.list_name FROM hv JOIN q ON q.survey = hv.survey AND q.name = hv.question
    WHERE hv.value IS NOT NULL
)
SELECT survey, question, value, count(DISTINCT id) AS respondents
FROM v
WHERE NOT EXISTS (SELECT 1 FROM choice_lists c WHERE c.survey = v.survey
                  AND c.list_name = v.list_name AND c.name = v.value)
GROUP BY survey, question, value
