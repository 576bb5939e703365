-- Disagreements between a household's packed lighting answer and its per-code dummies.
WITH kept AS (
    SELECT * FROM households
    QUALIFY row_number() OVER (PARTITION BY hhid ORDER BY submitted_at DESC, submission_uuid DESC) = 1
), long AS (
    SELECT * FROM (SELECT hhid, q301, COLUMNS('^q301__') FROM kept)
    UNPIVOT INCLUDE NULLS (dummy FOR col IN (COLUMNS('^q301__')))
), d AS (
    SELECT hhid, substr(col, 7) AS code,
           coalesce(list_contains(string_split(q301, ' '), substr(col, 7)), false) AS listed,
           CAST(dummy AS INTEGER) AS dummy
    FROM long
)
SELECT hhid, code, listed, dummy FROM d
WHERE (listed AND coalesce(dummy <> 1, true)) OR (NOT listed AND coalesce(dummy = 1, false))
