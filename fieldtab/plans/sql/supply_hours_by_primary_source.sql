-- Daily grid hours per zone and primary electricity source.
WITH kept AS (
    SELECT * FROM households
    QUALIFY row_number() OVER (PARTITION BY hhid ORDER BY submitted_at DESC, submission_uuid DESC) = 1
), sourced AS (
    SELECT k.zone, c.label AS source, CASE WHEN isfinite(k.q307_3) AND k.q307_3 <> 99 THEN k.q307_3 END AS hours
    FROM kept k LEFT JOIN choice_lists c ON c.survey = 'household' AND c.list_name = 'eleclist' AND c.name = k.q302::VARCHAR
)
SELECT zone, source, count(*) AS households, count(hours) AS answered, avg(hours) AS mean, median(hours) AS median
FROM sourced GROUP BY zone, source
