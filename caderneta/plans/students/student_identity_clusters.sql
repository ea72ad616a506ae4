WITH RECURSIVE seen AS (
    SELECT {'branch_code': branch_code, 'codigo_aluno': codigo_aluno} AS student, documento, email
    FROM (
        SELECT branch_code, codigo_aluno, documento, email FROM payment_detail
        UNION SELECT branch_code, codigo_aluno, documento, NULL FROM attendance
        UNION SELECT branch_code, codigo_aluno, NULL, email FROM debts
    )
    WHERE codigo_aluno IS NOT NULL
),
held AS (
    SELECT * FROM (
        SELECT student, read_document(documento) AS identifier FROM seen
        UNION SELECT student, lower(trim(email, ' ')) FROM seen WHERE contains(email, '@')
    )
    QUALIFY count(*) OVER (PARTITION BY identifier) <= 10
),
links AS (SELECT DISTINCT a.student, b.student AS neighbour FROM held a JOIN held b USING (identifier)),
reach (student, member) AS (
    SELECT student, student FROM seen
    UNION
    SELECT reach.student, links.neighbour FROM reach JOIN links ON links.student = reach.member
)
SELECT student.branch_code, student.codigo_aluno, min(member)['branch_code'] AS person_branch,
       min(member)['codigo_aluno'] AS person_code, count(*) AS person_size
FROM reach
GROUP BY student
