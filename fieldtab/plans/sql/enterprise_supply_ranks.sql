-- Per zone and electricity source: shares of enterprises naming it primary, secondary, tertiary.
WITH kept AS (
    SELECT * FROM enterprises
    QUALIFY row_number() OVER (PARTITION BY entid ORDER BY submitted_at DESC, submission_uuid DESC) = 1
), el AS (
    SELECT DISTINCT name, label, position FROM choice_lists
    WHERE survey = 'enterprise' AND list_name = 'eleclist'
), ll AS (
    SELECT DISTINCT name, label FROM choice_lists
    WHERE survey = 'enterprise' AND list_name = 'lightlist'
), r AS (
    SELECT zone, q302, q303,
           list_min(list_filter(
               list_transform(list_filter(string_split(q301, ' '),
                                          lambda t: regexp_full_match(t, '[+-]?[0-9]+')),
                              lambda t: TRY_CAST(t AS INTEGER)),
               lambda v: v IS NOT NULL AND v IS DISTINCT FROM q302 AND v IS DISTINCT FROM q303)) AS ter_code
    FROM kept
), d AS (
    SELECT r.zone, coalesce(p.label, 'None') AS pri, coalesce(s.label, 'None') AS sec,
           coalesce(t.label, 'None') AS ter
    FROM r
    LEFT JOIN el p ON p.name = CAST(r.q302 AS VARCHAR)
    LEFT JOIN el s ON s.name = CAST(r.q303 AS VARCHAR)
    LEFT JOIN ll t ON t.name = CAST(r.ter_code AS VARCHAR)
), k AS (
    SELECT zone,
           CASE WHEN pri IN ('National grid connection', 'Electric generator', 'Rechargeable battery', 'Dry cell battery / torch', 'None') THEN pri ELSE 'Other' END AS pri,
           CASE WHEN sec IN ('National grid connection', 'Electric generator', 'Rechargeable battery', 'Dry cell battery / torch', 'None') THEN sec ELSE 'Other' END AS sec,
           CASE WHEN ter IN ('National grid connection', 'Electric generator', 'Rechargeable battery', 'Dry cell battery / torch', 'None') THEN ter ELSE 'Other' END AS ter
    FROM d
), long AS (
    SELECT zone, 'pri' AS rank, pri AS source FROM k
    UNION ALL SELECT zone, 'sec', sec FROM k
    UNION ALL SELECT zone, 'ter', ter FROM k
), c AS (
    SELECT zone, rank, source, count(*) AS n FROM long GROUP BY zone, rank, source
), s AS (
    SELECT zone, rank, source,
           printf('%.1f%%', round_even((n / sum(n) OVER (PARTITION BY zone, rank)) * 1000.0, 0) / 10) AS share
    FROM c
), w AS (
    SELECT zone, source,
           coalesce(max(share) FILTER (WHERE rank = 'pri'), '0%') AS pri,
           coalesce(max(share) FILTER (WHERE rank = 'sec'), '0%') AS sec,
           coalesce(max(share) FILTER (WHERE rank = 'ter'), '0%') AS ter
    FROM s GROUP BY zone, source
)
SELECT w.zone, w.source, w.pri, w.sec, w.ter,
       CAST(row_number() OVER (ORDER BY w.zone, o.position) AS INTEGER) AS row_order
FROM w
JOIN (SELECT label, min(position) AS position FROM el GROUP BY label) o ON o.label = w.source
WHERE w.source <> 'None'
