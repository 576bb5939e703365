-- Each kept respondent's smallest lighting code that is neither its primary nor secondary source.
WITH kept AS (
    SELECT * FROM enterprises
    QUALIFY row_number() OVER (PARTITION BY entid ORDER BY submitted_at DESC, submission_uuid DESC) = 1
), ll AS (
    SELECT DISTINCT name, label FROM choice_lists WHERE survey = 'enterprise' AND list_name = 'lightlist'
), r AS (
    SELECT entid,
           list_min(list_filter(
               list_transform(list_filter(string_split(q301, ' '),
                                          lambda t: regexp_full_match(t, '[+-]?[0-9]+')),
                              lambda t: TRY_CAST(t AS INTEGER)),
               lambda v: v IS NOT NULL AND v IS DISTINCT FROM q302 AND v IS DISTINCT FROM q303)) AS ter_code
    FROM kept
)
SELECT r.entid, r.ter_code, ll.label AS ter_label
FROM r LEFT JOIN ll ON ll.name = CAST(r.ter_code AS VARCHAR)
