-- Connected households per zone and the highest tier whose limits on hours and watt-hours they reach.
WITH kept AS (
    SELECT * FROM households
    QUALIFY row_number() OVER (PARTITION BY hhid ORDER BY submitted_at DESC, submission_uuid DESC) = 1
), used AS (
    SELECT parent_uuid, sum(wh) AS wh
    FROM (SELECT parent_uuid, row_index, any_value(q405_1 * q405_2 * q405_3) AS wh FROM hh_appliances GROUP BY ALL)
    WHERE isfinite(wh) GROUP BY parent_uuid
), tiers(tier, hours, wh) AS (VALUES (0, -1e300, -1e300), (1, 4, 12), (2, 4, 200), (3, 8, 1000), (4, 16, 3400), (5, 23, 8200)
), placed AS (
    SELECT k.hhid, k.zone, max(t.tier) AS tier
    FROM kept k LEFT JOIN used u ON u.parent_uuid = k.submission_uuid
    LEFT JOIN tiers t ON isfinite(k.q307_3) AND k.q307_3 <> 99 AND k.q307_3 >= t.hours AND u.wh > t.wh - 0.000001
    WHERE k.q301__1 = 1 GROUP BY k.hhid, k.zone
)
SELECT zone, tier, count(*) AS households, count(*) / sum(count(*)) OVER (PARTITION BY zone) AS share
FROM placed GROUP BY zone, tier
