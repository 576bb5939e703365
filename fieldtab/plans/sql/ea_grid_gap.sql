-- Own grid connection of households and enterprises per frame EA, with the frame's flag.
WITH kh AS (
    SELECT * FROM households
    QUALIFY row_number() OVER (PARTITION BY hhid ORDER BY submitted_at DESC, submission_uuid DESC) = 1
), ke AS (
    SELECT * FROM enterprises
    QUALIFY row_number() OVER (PARTITION BY entid ORDER BY submitted_at DESC, submission_uuid DESC) = 1
), h AS (
    SELECT eaid, count(q301__1) AS hh_n, avg(CASE WHEN q301__1 = 1 THEN 1.0 WHEN q301__1 IS NOT NULL THEN 0.0 END) AS hh_grid
    FROM kh GROUP BY eaid
), e AS (
    SELECT eaid, count(q301__1) AS ent_n, avg(CASE WHEN q301__1 = 1 THEN 1.0 WHEN q301__1 IS NOT NULL THEN 0.0 END) AS ent_grid
    FROM ke GROUP BY eaid
)
SELECT f.eaid, f.zone, f.elec2019, coalesce(h.hh_n, 0) AS hh_n, coalesce(e.ent_n, 0) AS ent_n,
       h.hh_grid, e.ent_grid, e.ent_grid - h.hh_grid AS gap
FROM enum_areas f LEFT JOIN h ON h.eaid = f.eaid LEFT JOIN e ON e.eaid = f.eaid
WHERE h.eaid IS NOT NULL OR e.eaid IS NOT NULL
