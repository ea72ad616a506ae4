WITH observed AS (
    SELECT curso, coalesce(withdrew <= DATE '2025-06-30', false) AS has_left,
           (if(has_left, withdrew, DATE '2025-06-30') - joined)::INT AS lasted
    FROM ${distinct_enrollments}
    WHERE curso IS NOT NULL AND joined <= DATE '2025-06-30' AND (withdrew IS NULL OR withdrew >= joined)
),
steps AS (
    SELECT curso, days, count(*) FILTER (lasted >= days) AS at_risk,
           count(*) FILTER (has_left AND lasted = days) AS withdrawals
    FROM (SELECT DISTINCT curso, lasted AS days FROM observed WHERE has_left) JOIN observed USING (curso)
    GROUP BY ALL
)
SELECT *, product(1 - withdrawals / at_risk) OVER (PARTITION BY curso ORDER BY days) AS survival FROM steps
