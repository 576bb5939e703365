-- Histogram (bin centre, share of the bin) and ECDF (distinct value, share at or below it)
-- of grid hours per zone and survey, as layers of one table.
WITH kh AS (
    SELECT * FROM households
    QUALIFY row_number() OVER (PARTITION BY hhid ORDER BY submitted_at DESC, submission_uuid DESC) = 1
), ke AS (
    SELECT * FROM enterprises
    QUALIFY row_number() OVER (PARTITION BY entid ORDER BY submitted_at DESC, submission_uuid DESC) = 1
), stacked AS (
    SELECT 'Household' AS survey, zone, q307_3 AS hours FROM kh
    UNION ALL SELECT 'Enterprise', zone, q307_3 FROM ke
), v AS (
    SELECT zone, survey, hours FROM stacked WHERE hours IS NOT NULL AND isfinite(hours)
), o AS (
    SELECT 0.25 + floor((min(hours) - 0.25) / 0.5) * 0.5 AS origin, max(hours) AS hi FROM v
), c AS (
    SELECT zone, survey, greatest(CAST(ceil((hours - o.origin) / 0.5) AS BIGINT), 1) AS bin, count(*) AS n
    FROM v, o GROUP BY ALL
), t AS (
    SELECT zone, survey, sum(n) AS total FROM c GROUP BY zone, survey
), g AS (
    SELECT t.zone, t.survey, t.total,
           unnest(range(1, greatest(CAST(ceil((o.hi - o.origin) / 0.5) AS BIGINT), 1) + 1)) AS bin
    FROM t, o
), d AS (
    SELECT zone, survey, hours, count(*) AS n FROM v GROUP BY zone, survey, hours
)
SELECT g.zone, g.survey, 'histogram' AS layer, o.origin + (g.bin - 0.5) * 0.5 AS x,
       coalesce(c.n, 0) / g.total AS prop
FROM g CROSS JOIN o LEFT JOIN c ON c.zone = g.zone AND c.survey = g.survey AND c.bin = g.bin
UNION ALL
SELECT zone, survey, 'ecdf', hours,
       sum(n) OVER (PARTITION BY zone, survey ORDER BY hours) / sum(n) OVER (PARTITION BY zone, survey)
FROM d
