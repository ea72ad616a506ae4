WITH events AS (
    SELECT branch_code, curso, unnest([read_date(data_matricula), read_date(data_baixa)]) AS day,
           unnest([1, -1]) AS change
    FROM enrollments WHERE matricula IS NOT NULL AND curso IS NOT NULL
)
SELECT branch_code, curso, day, count(*) FILTER (change = 1) AS enrolled, count(*) FILTER (change = -1) AS withdrawn,
       sum(change)::BIGINT AS net_change
FROM events
WHERE day IS NOT NULL
GROUP BY ALL
