SELECT branch_code, ciclo, count(*) AS enrolled, count(read_date(data_baixa)) AS withdrawn,
       enrolled - withdrawn AS net_intake
FROM enrollments
WHERE ciclo IS NOT NULL
GROUP BY branch_code, ciclo
