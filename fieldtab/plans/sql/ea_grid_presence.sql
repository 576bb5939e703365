-- Per (zone, eaid) of kept households: households, those on the grid, community grid flag.
WITH kept AS (
    SELECT * FROM households
    QUALIFY row_number() OVER (PARTITION BY hhid ORDER BY submitted_at DESC, submission_uuid DESC) = 1
)
SELECT zone, eaid, count(*) AS households, count(*) FILTER (WHERE q301__1 = 1) AS grid_households,
       max(CASE WHEN coalesce(q301__1 = 1, false) OR coalesce(q302 = 1, false)
                     OR coalesce(q303 = 1, false) THEN 1 ELSE 0 END) AS com_grid
FROM kept GROUP BY zone, eaid
