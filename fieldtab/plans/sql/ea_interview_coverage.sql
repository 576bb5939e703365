-- Interviewed households and enterprises per frame EA against its household count.
WITH kh AS (
    SELECT * FROM households
    QUALIFY row_number() OVER (PARTITION BY hhid ORDER BY submitted_at DESC, submission_uuid DESC) = 1
), ke AS (
    SELECT * FROM enterprises
    QUALIFY row_number() OVER (PARTITION BY entid ORDER BY submitted_at DESC, submission_uuid DESC) = 1
)
SELECT f.eaid, f.zone, f.state, f.hhs,
       (SELECT count(*) FROM kh WHERE kh.eaid = f.eaid) AS interviewed,
       (SELECT count(*) FROM ke WHERE ke.eaid = f.eaid) AS enterprises,
       (SELECT count(*) FROM kh WHERE kh.eaid = f.eaid) / nullif(f.hhs, 0) AS coverage
FROM enum_areas f
