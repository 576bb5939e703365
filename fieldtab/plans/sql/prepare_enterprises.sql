-- Kept enterprises with stratum and the EA weight carried by the kept households of the EA.
WITH kh AS (
    SELECT * FROM households
    QUALIFY row_number() OVER (PARTITION BY hhid ORDER BY submitted_at DESC, submission_uuid DESC) = 1
), ke AS (
    SELECT * FROM enterprises
    QUALIFY row_number() OVER (PARTITION BY entid ORDER BY submitted_at DESC, submission_uuid DESC) = 1
), w AS (
    SELECT eaid, min(natweight) AS natweight FROM kh WHERE natweight IS NOT NULL GROUP BY eaid
)
SELECT e.entid, e.zone, e.eaid,
       CASE WHEN f.urca_cat IN ('Town', '<1hr to large city', '<1hr to int. city',
                                '<1hr to small city/town+') THEN f.urca_cat END AS strata,
       f.urca, w.natweight
FROM ke e
LEFT JOIN enum_areas f ON e.eaid = f.eaid
LEFT JOIN w ON w.eaid = e.eaid
