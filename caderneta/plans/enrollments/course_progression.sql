WITH taken AS (
    SELECT branch_code, codigo_aluno, curso AS from_course, lead(curso) OVER student AS to_course,
           lead(joined) OVER student - joined AS gap, count(*) OVER (PARTITION BY curso) AS course_size
    FROM ${distinct_enrollments}
    WHERE codigo_aluno IS NOT NULL AND curso IS NOT NULL AND joined IS NOT NULL
    WINDOW student AS (PARTITION BY branch_code, codigo_aluno ORDER BY joined, row_id)
)
SELECT from_course, to_course, count(*) AS step_count, count(DISTINCT (branch_code, codigo_aluno)) AS students,
       count(*) / max(course_size) AS share, avg(gap) AS mean_gap_days
FROM taken
WHERE to_course IS NOT NULL
GROUP BY ALL
