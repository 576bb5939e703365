-- Community grid share and household lighting shares per zone, first seven sources and Other.
WITH kept AS (
    SELECT * FROM households
    QUALIFY row_number() OVER (PARTITION BY hhid ORDER BY submitted_at DESC, submission_uuid DESC) = 1
), ea AS (
    SELECT zone, eaid,
           max(CASE WHEN coalesce(q301__1 = 1, false) OR coalesce(q302 = 1, false)
                         OR coalesce(q303 = 1, false) THEN 1 ELSE 0 END) AS com_grid
    FROM kept GROUP BY zone, eaid
), comm AS (
    SELECT k.zone, avg(ea.com_grid) AS share FROM kept k JOIN ea ON ea.zone = k.zone AND ea.eaid = k.eaid
    GROUP BY k.zone
), ll AS (
    SELECT label, min(position) AS position FROM (
        SELECT DISTINCT name, label, position FROM choice_lists
        WHERE survey = 'household' AND list_name = 'lightlist') GROUP BY label
), lln AS (
    SELECT DISTINCT name, label FROM choice_lists WHERE survey = 'household' AND list_name = 'lightlist'
), t AS (
    SELECT hhid, zone, unnest(coalesce(string_split(q301, ' '), [NULL])) AS token FROM kept
), lab AS (
    SELECT t.hhid, t.zone, lln.label FROM t LEFT JOIN lln ON lln.name = t.token
), z AS (
    SELECT zone, count(*) AS h FROM kept GROUP BY zone
), labels AS (SELECT DISTINCT label FROM lab
), st AS (
    SELECT zone, label, count(*) AS m, count(DISTINCT hhid) AS s FROM lab GROUP BY zone, label
), sh AS (
    SELECT z.zone, labels.label,
           coalesce(st.m, 0) / (z.h - coalesce(st.s, 0) + coalesce(st.m, 0)) AS share
    FROM z CROSS JOIN labels
    LEFT JOIN st ON st.zone = z.zone AND st.label IS NOT DISTINCT FROM labels.label
), lumped AS (
    SELECT sh.zone,
           CASE WHEN ll.position <= 7 THEN sh.label ELSE 'Other' END AS access,
           CASE WHEN ll.position <= 7 THEN ll.position ELSE 8 END AS pos, sh.share
    FROM sh LEFT JOIN ll ON ll.label = sh.label
), rows AS (
    SELECT 'Community-level' AS section, 'National grid connection' AS access, zone, share, 0 AS pos FROM comm
    UNION ALL
    SELECT 'Household-level', access, zone, sum(share), pos FROM lumped GROUP BY zone, access, pos
)
SELECT section, access, zone, printf('%d%%', CAST(round_even(share * 100, 0) AS BIGINT)) AS share,
       CAST(dense_rank() OVER (ORDER BY pos) AS INTEGER) AS row_order
FROM rows
