SELECT branch_code, curso,
       CASE WHEN days IS NULL THEN 'undated' WHEN days > 180 THEN 'over_180' WHEN days > 90 THEN '91-180'
            WHEN days > 60 THEN '61-90' WHEN days > 30 THEN '31-60' WHEN days > 0 THEN '1-30'
            ELSE 'not_due' END AS band,
       count(*) AS installments, count(DISTINCT codigo_aluno) AS students,
       coalesce(sum(read_number(valor_divida)), 0)::DOUBLE AS amount,
       coalesce(sum(read_number(juro)), 0)::DOUBLE AS interest
FROM (SELECT *, DATE '2025-06-30' - read_date(data_vencimento) AS days FROM debts)
WHERE conceito IS DISTINCT FROM 'Juro'
GROUP BY ALL
