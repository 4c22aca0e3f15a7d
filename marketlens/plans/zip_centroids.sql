-- Per zip prefix over distinct in-country points: count, mean position, most frequent
-- city and state (ties by smallest text).
WITH kept AS (
    SELECT DISTINCT * FROM zip_points
    WHERE geolocation_lat BETWEEN -35 AND 6 AND geolocation_lng BETWEEN -75 AND -33
),
cities AS (
    SELECT geolocation_zip_code_prefix AS z, geolocation_city AS city,
           row_number() OVER (PARTITION BY geolocation_zip_code_prefix
                              ORDER BY count(*) DESC, geolocation_city) AS rn
    FROM kept GROUP BY 1, 2
),
states AS (
    SELECT geolocation_zip_code_prefix AS z, geolocation_state AS state,
           row_number() OVER (PARTITION BY geolocation_zip_code_prefix
                              ORDER BY count(*) DESC, geolocation_state) AS rn
    FROM kept GROUP BY 1, 2
)
SELECT k.geolocation_zip_code_prefix, CAST(count(*) AS BIGINT) AS points,
       avg(k.geolocation_lat) AS lat, avg(k.geolocation_lng) AS lng,
       any_value(c.city) AS city, any_value(s.state) AS state
FROM kept AS k
JOIN cities AS c ON c.z = k.geolocation_zip_code_prefix AND c.rn = 1
JOIN states AS s ON s.z = k.geolocation_zip_code_prefix AND s.rn = 1
GROUP BY 1
