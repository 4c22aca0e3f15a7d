-- For each word in reviews, the reviews that have it and how they score.
WITH reviews AS (SELECT row_number() OVER () AS n, * FROM (SELECT DISTINCT * FROM stg_order_reviews)),
words AS (
    SELECT DISTINCT n, review_score, unnest(regexp_extract_all(lower(concat_ws(' ', title, message)),
                                                               '[\p{L}\p{M}]+')) AS word
    FROM reviews
)
SELECT word, count(*) AS reviews, avg(review_score) AS avg_score,
       count(*) FILTER (review_score <= 2) AS low_scores
FROM words GROUP BY word
