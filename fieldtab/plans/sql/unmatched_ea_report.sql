-- EA ids typed by kept respondents matching no frame EA, with counts and a suggestion.
WITH kh AS (
    SELECT * FROM households
    QUALIFY row_number() OVER (PARTITION BY hhid ORDER BY submitted_at DESC, submission_uuid DESC) = 1
), ke AS (
    SELECT * FROM enterprises
    QUALIFY row_number() OVER (PARTITION BY entid ORDER BY submitted_at DESC, submission_uuid DESC) = 1
), ids AS (
    SELECT eaid, 1 AS h, 0 AS e FROM kh UNION ALL SELECT eaid, 0, 1 FROM ke
), c AS (
    SELECT eaid, CAST(sum(h) AS BIGINT) AS households, CAST(sum(e) AS BIGINT) AS enterprises
    FROM ids GROUP BY eaid
)
SELECT c.eaid, c.households, c.enterprises, f.eaid AS suggested
FROM c LEFT JOIN enum_areas f ON f.eaid = upper(regexp_replace(c.eaid, '^\s+|\s+$', '', 'g'))
WHERE c.eaid NOT IN (SELECT eaid FROM enum_areas)
