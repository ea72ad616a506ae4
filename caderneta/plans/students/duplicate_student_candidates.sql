WITH latest AS (
    SELECT branch_code, codigo_aluno, arg_max(nome, row_id) AS spelled
    FROM enrollments WHERE codigo_aluno IS NOT NULL AND nome IS NOT NULL GROUP BY ALL
),
students AS (
    SELECT *, trim(regexp_replace(lower(strip_accents(spelled)), '[ \t\n\v\f\r]+', ' ', 'g'), ' ') AS name
    FROM latest WHERE name <> ''
),
-- DuckDB measures edits in bytes, of which a character has up to four, so close pairs are checked by character.
close_pairs AS (
    SELECT branch_code, a.codigo_aluno AS codigo_a, b.codigo_aluno AS codigo_b, a.name AS name_a, b.name AS name_b
    FROM students a JOIN students b USING (branch_code)
    WHERE a.codigo_aluno < b.codigo_aluno AND abs(length(a.name) - length(b.name)) <= 1
      AND levenshtein(a.name, b.name) <= 4
)
SELECT *, (name_a <> name_b)::INT AS distance
FROM close_pairs
WHERE list_bool_or([
    left(name_a, i) = left(name_b, i) AND (
        substr(name_a, i + 2) IN (substr(name_b, i + 1), substr(name_b, i + 2))
        OR substr(name_a, i + 1) = substr(name_b, i + 2)
    )
    FOR i IN range(length(name_a) + 1)
])
