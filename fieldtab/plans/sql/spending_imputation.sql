-- Weekly spending, missing answers filled from the household at the same part of the way among donors of zone and stratum.
WITH kept AS (
    SELECT * FROM households
    QUALIFY row_number() OVER (PARTITION BY hhid ORDER BY submitted_at DESC, submission_uuid DESC) = 1
), asked AS (
    SELECT k.hhid, k.zone, f.urca_cat AS strata, CASE WHEN isfinite(q218) AND q218 <> -99 THEN q218 END AS spending,
           list_sum(list_transform([q207_1, q207_2, q207_3, q212, q215, q402__1, q402__2, q402__3, q402__4, q402__5, q402__6,
                                    q402__7, q402__8, q402__9, q402__10, q402__11, q402__12, q404__1, q404__2, q404__3, q404__4],
                                   lambda x: coalesce((x > 0)::INT, 0))) AS owned
    FROM kept k LEFT JOIN enum_areas f ON k.eaid = f.eaid
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY zone, strata, spending IS NULL ORDER BY owned, hhid) - 1 AS place,
           count(spending) OVER (PARTITION BY zone, strata) AS donors,
           count(*) FILTER (spending IS NULL) OVER (PARTITION BY zone, strata) AS receivers
    FROM asked
)
SELECT r.hhid, r.zone, r.strata, coalesce(r.spending, d.spending) AS spending, d.hhid IS NOT NULL AS imputed, d.hhid AS donor_hhid
FROM placed r
LEFT JOIN placed d ON r.spending IS NULL AND d.spending IS NOT NULL AND d.zone IS NOT DISTINCT FROM r.zone
                      AND d.strata IS NOT DISTINCT FROM r.strata AND d.place = r.place * r.donors // nullif(r.receivers, 0)
