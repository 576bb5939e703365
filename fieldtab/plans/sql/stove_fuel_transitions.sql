-- Per zone: resubmitted households by primary stove in their first and their kept submission.
WITH subs AS (
    SELECT DISTINCT ON (submission_uuid) hhid, submission_uuid, submitted_at, zone FROM households
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY hhid ORDER BY submitted_at, submission_uuid) AS up,
           row_number() OVER (PARTITION BY hhid ORDER BY submitted_at DESC, submission_uuid DESC) AS down,
           count(*) OVER (PARTITION BY hhid) AS n
    FROM subs
), r AS (
    SELECT DISTINCT ON (parent_uuid, row_index) * FROM hh_stoves
), p AS (
    SELECT parent_uuid,
           CASE WHEN q502 LIKE '%Kero%' THEN 'Kerosene' ELSE regexp_replace(q502, ' stove', '') END AS stove
    FROM r WHERE q502_1 > 0 AND q502_2 IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY parent_uuid ORDER BY q502_2 DESC, row_index) = 1
), pairs AS (
    SELECT l.zone, pf.stove AS from_stove, pl.stove AS to_stove
    FROM ranked f JOIN ranked l ON l.hhid = f.hhid AND l.down = 1
    JOIN p pf ON pf.parent_uuid = f.submission_uuid
    JOIN p pl ON pl.parent_uuid = l.submission_uuid
    WHERE f.up = 1 AND f.n >= 2
), c AS (
    SELECT zone, from_stove, to_stove, count(*) AS households FROM pairs GROUP BY ALL
)
SELECT zone, from_stove, to_stove, households, households / sum(households) OVER (PARTITION BY zone) AS share
FROM c
