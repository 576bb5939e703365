-- Each kept household's integer lighting codes in ascending order.
WITH kept AS (
    SELECT * FROM households
    QUALIFY row_number() OVER (PARTITION BY hhid ORDER BY submitted_at DESC, submission_uuid DESC) = 1
)
SELECT hhid,
       coalesce(list_sort(list_filter(
           list_transform(list_filter(string_split(q301, ' '),
                                      lambda t: regexp_full_match(t, '[+-]?[0-9]+')),
                          lambda t: TRY_CAST(t AS INTEGER)),
           lambda v: v IS NOT NULL)), []) AS codes
FROM kept
