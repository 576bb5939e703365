-- Weighted and unweighted own-grid share per zone and stratum label.
WITH kept AS (
    SELECT * FROM households
    QUALIFY row_number() OVER (PARTITION BY hhid ORDER BY submitted_at DESC, submission_uuid DESC) = 1
), k AS (
    SELECT kept.zone, f.urca_cat AS strata, natweight, CASE WHEN q301__1 = 1 THEN 1.0 ELSE 0.0 END AS g
    FROM kept LEFT JOIN enum_areas f ON f.eaid = kept.eaid
    WHERE natweight IS NOT NULL AND q301__1 IS NOT NULL
)
SELECT zone, strata, count(*) AS n, sum(natweight) AS weight_sum,
       sum(natweight * g) / sum(natweight) AS share, avg(g) AS share_unweighted
FROM k GROUP BY zone, strata
