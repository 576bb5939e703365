-- Kept households more than 10 km from their EA's median position (EAs with 3+ fixes).
WITH kept AS (
    SELECT * FROM households
    QUALIFY row_number() OVER (PARTITION BY hhid ORDER BY submitted_at DESC, submission_uuid DESC) = 1
), loc AS (
    SELECT hhid, eaid, gps_latitude, gps_longitude FROM kept
    WHERE gps_latitude IS NOT NULL AND gps_longitude IS NOT NULL
), c AS (
    SELECT eaid, median(gps_latitude) AS center_latitude, median(gps_longitude) AS center_longitude
    FROM loc GROUP BY eaid HAVING count(*) >= 3
), d AS (
    SELECT loc.*, c.center_latitude, c.center_longitude,
           2 * 6371.0 * asin(sqrt(least(1.0,
               pow(sin((radians(c.center_latitude) - radians(loc.gps_latitude)) / 2), 2)
               + cos(radians(loc.gps_latitude)) * cos(radians(c.center_latitude))
                 * pow(sin((radians(c.center_longitude) - radians(loc.gps_longitude)) / 2), 2)))) AS distance_km
    FROM loc JOIN c ON c.eaid = loc.eaid
)
SELECT hhid, eaid, gps_latitude, gps_longitude, center_latitude, center_longitude, distance_km
FROM d WHERE distance_km > 10
