-- Each kept respondent's primary and secondary electricity source codes and labels.
WITH kept AS (
    SELECT * FROM households
    QUALIFY row_number() OVER (PARTITION BY hhid ORDER BY submitted_at DESC, submission_uuid DESC) = 1
), el AS (
    SELECT DISTINCT name, label FROM choice_lists WHERE survey = 'household' AND list_name = 'eleclist'
)
SELECT k.hhid, k.q302, p.label AS pri_label, k.q303, s.label AS sec_label
FROM kept k
LEFT JOIN el p ON p.name = CAST(k.q302 AS VARCHAR)
LEFT JOIN el s ON s.name = CAST(k.q303 AS VARCHAR)
