-- Kept enterprises per zone and business type: count, female ownership, employees, own grid.
WITH kept AS (
    SELECT * FROM enterprises
    QUALIFY row_number() OVER (PARTITION BY entid ORDER BY submitted_at DESC, submission_uuid DESC) = 1
)
SELECT zone, business_type, count(*) AS enterprises, avg(q213_1) AS female_share,
       avg(q211) AS employees_mean,
       avg(CASE WHEN q301__1 IS NOT NULL THEN CASE WHEN q301__1 = 1 THEN 1 ELSE 0 END END) AS grid_share
FROM kept GROUP BY zone, business_type
