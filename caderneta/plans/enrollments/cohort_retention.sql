WITH followed AS (
    SELECT *, date_trunc('month', joined)::DATE AS cohort,
           unnest(generate_series(0, date_diff('month', joined, DATE '2025-06-30')))::INT AS months_since
    FROM ${distinct_enrollments} WHERE joined <= DATE '2025-06-30'
)
SELECT branch_code, cohort, months_since, count(*) AS cohort_size,
       count(*) FILTER (withdrew IS NULL OR withdrew > last_day(cohort + to_months(months_since))) AS retained,
       retained / cohort_size AS retention
FROM followed
GROUP BY branch_code, cohort, months_since
