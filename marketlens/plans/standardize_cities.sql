-- Every spelling of a buyer's or seller's city, with the spelling that most points, or else most people, have.
WITH people AS (
    SELECT customer_state AS state, customer_city AS city, 1 AS buyer, 0 AS seller FROM buyers
    UNION ALL SELECT seller_state, seller_city, 0, 1 FROM sellers
), counts AS (
    SELECT state, city, sum(buyer)::BIGINT AS buyers, sum(seller)::BIGINT AS sellers FROM people GROUP BY ALL
), spellings AS (
    SELECT geolocation_state AS state, geolocation_city AS city, count(*) AS votes, 0 AS source
    FROM (SELECT DISTINCT * FROM zip_points) GROUP BY ALL
    UNION ALL SELECT state, city, buyers + sellers, 1 FROM counts
), named AS (
    SELECT *, trim(regexp_replace(strip_accents(lower(city)), '\s+', ' ', 'g')) AS name FROM spellings
), standard AS (
    SELECT state, name, first(city ORDER BY source, votes DESC, city) AS standard_city FROM named GROUP BY ALL
)
SELECT c.state, c.city, c.buyers, c.sellers, s.standard_city
FROM counts c LEFT JOIN standard s ON s.state IS NOT DISTINCT FROM c.state
    AND s.name IS NOT DISTINCT FROM trim(regexp_replace(strip_accents(lower(c.city)), '\s+', ' ', 'g'))
