-- Distance from every unconnected household to the nearest connected household or enterprise.
WITH hh AS (
    SELECT * FROM households
    QUALIFY row_number() OVER (PARTITION BY hhid ORDER BY submitted_at DESC, submission_uuid DESC) = 1
), ent AS (
    SELECT * FROM enterprises
    QUALIFY row_number() OVER (PARTITION BY entid ORDER BY submitted_at DESC, submission_uuid DESC) = 1
), connected AS (
    SELECT DISTINCT radians(gps_latitude) AS lat, radians(gps_longitude) AS lon
    FROM (SELECT gps_latitude, gps_longitude, q301__1 FROM hh
          UNION ALL SELECT gps_latitude, gps_longitude, q301__1 FROM ent)
    WHERE q301__1 = 1 AND gps_latitude BETWEEN -90 AND 90 AND gps_longitude BETWEEN -180 AND 180
), unconnected AS (
    SELECT hhid, zone, radians(gps_latitude) AS lat, radians(gps_longitude) AS lon FROM hh
    WHERE q301__1 <> 1 AND gps_latitude BETWEEN -90 AND 90 AND gps_longitude BETWEEN -180 AND 180
)
SELECT u.hhid, any_value(u.zone) AS zone,
       2 * 6371 * asin(sqrt(least(1.0, min(pow(sin((u.lat - c.lat) / 2), 2)
           + cos(u.lat) * cos(c.lat) * pow(sin((u.lon - c.lon) / 2), 2))))) AS distance_km
FROM unconnected u LEFT JOIN connected c ON true
GROUP BY u.hhid
