-- Each kept household's lighting answer, one row per token with its lightlist label.
WITH kept AS (
    SELECT * FROM households
    QUALIFY row_number() OVER (PARTITION BY hhid ORDER BY submitted_at DESC, submission_uuid DESC) = 1
), l AS (
    SELECT hhid, coalesce(string_split(q301, ' '), [NULL]) AS toks FROM kept
), t AS (
    SELECT hhid, unnest(range(1, len(toks) + 1)) AS i, unnest(toks) AS token FROM l
), ll AS (
    SELECT DISTINCT name, label FROM choice_lists WHERE survey = 'household' AND list_name = 'lightlist'
)
SELECT t.hhid, CAST(t.i AS INTEGER) AS token_index, t.token, ll.label
FROM t LEFT JOIN ll ON ll.name = t.token
