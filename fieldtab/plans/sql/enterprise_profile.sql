-- Mean of ten enterprise characteristics per zone, rounded half to even to 2 decimals.
WITH kept AS (
    SELECT * FROM enterprises
    QUALIFY row_number() OVER (PARTITION BY entid ORDER BY submitted_at DESC, submission_uuid DESC) = 1
), v AS (
    SELECT zone, 'ageowner' AS variable, 'Age of owner' AS label, 1 AS row_order, CAST(q213_2 AS DOUBLE) AS x FROM kept
    UNION ALL SELECT zone, 'ownerfemale', 'Female owner', 2, q213_1 FROM kept
    UNION ALL SELECT zone, 'bicycle', 'Number of bicycles', 3, q209_1 FROM kept
    UNION ALL SELECT zone, 'motorbike', 'Number of motorbikes', 4, q209_2 FROM kept
    UNION ALL SELECT zone, 'car', 'Number of cars', 5, q209_3 FROM kept
    UNION ALL SELECT zone, 'bankacc', 'Share using Bank', 6, q214 FROM kept
    UNION ALL SELECT zone, 'mobmoney', 'Share using Mobile Money', 7, q217 FROM kept
    UNION ALL SELECT zone, 'assets', 'Total assets', 8, q210 FROM kept
    UNION ALL SELECT zone, 'fte', 'Full-time employees', 9, q211 FROM kept
    UNION ALL SELECT zone, 'salaries', 'Monthly salaries', 10, q212 FROM kept
)
SELECT zone, variable, label, CAST(row_order AS INTEGER) AS row_order,
       round_even(avg(x) * 100, 0) / 100 AS mean
FROM v GROUP BY zone, variable, label, row_order
