-- Mean of eight household characteristics per zone, rounded half to even to 2 decimals.
WITH kept AS (
    SELECT * FROM households
    QUALIFY row_number() OVER (PARTITION BY hhid ORDER BY submitted_at DESC, submission_uuid DESC) = 1
), v AS (
    SELECT zone, 'agehead' AS variable, 'Age of household head' AS label, 1 AS row_order,
           CAST(CASE WHEN q104 = 1 THEN q106 WHEN q104 IS NOT NULL THEN q109 END AS DOUBLE) AS x FROM kept
    UNION ALL SELECT zone, 'adults', 'Household adults', 2, q201 FROM kept
    UNION ALL SELECT zone, 'bicycle', 'Number of bicycles', 3, q207_1 FROM kept
    UNION ALL SELECT zone, 'motorbike', 'Number of motorbikes', 4, q207_2 FROM kept
    UNION ALL SELECT zone, 'car', 'Number of cars', 5, q207_3 FROM kept
    UNION ALL SELECT zone, 'bankcc', 'Share using Bank', 6, q212 FROM kept
    UNION ALL SELECT zone, 'mobmoney', 'Share using Mobile Money', 7, q215 FROM kept
    UNION ALL SELECT zone, 'exp', 'Weekly (non-energy) expenditures', 8, q218 FROM kept
)
SELECT zone, variable, label, CAST(row_order AS INTEGER) AS row_order,
       round_even(avg(x) * 100, 0) / 100 AS mean
FROM v GROUP BY zone, variable, label, row_order
