-- The first 20 cells of the retention matrix, earliest cohorts and offsets first.
SELECT cohort_month, months_since_first, users
FROM mart_cohorts
ORDER BY cohort_month, months_since_first
LIMIT 20
