WITH spans AS (
    SELECT branch_code, curso, read_date(data_matricula) AS joined,
           CASE WHEN read_date(data_baixa) IS NOT NULL THEN greatest(read_date(data_baixa), joined) END AS withdrew
    FROM enrollments WHERE matricula IS NOT NULL AND curso IS NOT NULL AND joined IS NOT NULL
),
calendar AS (
    SELECT branch_code, curso,
           unnest(generate_series(min(joined), max(coalesce(withdrew, joined)), INTERVAL 1 DAY))::DATE AS day
    FROM spans GROUP BY branch_code, curso
)
SELECT branch_code, curso, day, count(*) FILTER (joined = day) AS enrolled,
       count(*) FILTER (withdrew = day) AS withdrawn,
       count(*) FILTER (joined <= day AND (withdrew IS NULL OR withdrew > day)) AS headcount
FROM calendar JOIN spans USING (branch_code, curso)
GROUP BY ALL
