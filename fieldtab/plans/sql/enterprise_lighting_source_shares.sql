-- Per zone and lighting label seen anywhere: mentions, selectors, respondents and share.
WITH kept AS (
    SELECT * FROM enterprises
    QUALIFY row_number() OVER (PARTITION BY entid ORDER BY submitted_at DESC, submission_uuid DESC) = 1
), ll AS (
    SELECT DISTINCT name, label FROM choice_lists WHERE survey = 'enterprise' AND list_name = 'lightlist'
), t AS (
    SELECT entid, zone, unnest(coalesce(string_split(q301, ' '), [NULL])) AS token FROM kept
), lab AS (
    SELECT t.entid, t.zone, ll.label FROM t LEFT JOIN ll ON ll.name = t.token
), z AS (
    SELECT zone, count(*) AS h FROM kept GROUP BY zone
), labels AS (
    SELECT DISTINCT label FROM lab
), grid AS (
    SELECT z.zone, labels.label, z.h FROM z, labels
), st AS (
    SELECT zone, label, count(*) AS m, count(DISTINCT entid) AS s FROM lab GROUP BY zone, label
)
SELECT g.zone, g.label, coalesce(st.m, 0) AS mentions, coalesce(st.s, 0) AS selectors,
       g.h AS respondents, coalesce(st.m, 0) / (g.h - coalesce(st.s, 0) + coalesce(st.m, 0)) AS share
FROM grid g LEFT JOIN st ON st.zone = g.zone AND st.label IS NOT DISTINCT FROM g.label
