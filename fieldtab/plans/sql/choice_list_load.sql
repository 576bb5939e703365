-- Per survey and choice list: size, distinct codes, position range, order check, codebook use.
WITH l AS (
    SELECT survey, list_name, count(*) AS n_codes, count(DISTINCT name) AS n_distinct,
           min(position) AS min_position, max(position) AS max_position,
           count(DISTINCT position) AS np
    FROM choice_lists GROUP BY survey, list_name
), u AS (
    SELECT survey, list_name, count(*) AS used_by FROM codebooks
    WHERE list_name IS NOT NULL GROUP BY survey, list_name
)
SELECT l.survey, l.list_name, l.n_codes, l.n_distinct, l.min_position, l.max_position,
       (l.min_position = 1 AND l.max_position = l.n_codes AND l.np = l.n_codes) AS ordered,
       coalesce(u.used_by, 0) AS used_by
FROM l LEFT JOIN u ON u.survey = l.survey AND u.list_name = l.list_name
