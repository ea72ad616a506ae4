SELECT branch_code, curso, estado, count(*) AS enrollments
FROM enrollments
WHERE curso IS NOT NULL AND estado IS NOT NULL
GROUP BY ALL
