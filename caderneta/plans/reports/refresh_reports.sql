WITH current_rows AS MATERIALIZED ${current_page_rows},
payment_ledger AS (
    SELECT row_id, branch_code, cells[1] AS codigo_cobranca, cells[2] AS nome, cells[3] AS documento,
           cells[4] AS valor_rs, cells[5] AS imputado_rs, cells[6] AS saldo_rs, cells[7] AS forma_pagamento,
           cells[8] AS conta, cells[9] AS data_pagamento, cells[10] AS periodo, cells[11] AS data_vencimento,
           cells[12] AS estado, cells[13] AS valor, cells[14] AS imputado, cells[15] AS saldo
    FROM current_rows WHERE feed = 'payment_ledger'
),
payment_detail AS (
    SELECT row_id, branch_code, cells[1] AS codigo_aluno, cells[2] AS matricula, cells[3] AS nome,
           cells[4] AS codigo_cobranca, cells[5] AS email, cells[6] AS conceito, cells[7] AS curso,
           cells[8] AS parcela, cells[9] AS valor, cells[10] AS forma_pagamento, cells[11] AS usuario,
           cells[12] AS data, cells[13] AS estado, cells[14] AS documento, cells[15] AS endereco,
           cells[16] AS bairro, cells[17] AS cep, cells[18] AS cidade
    FROM current_rows WHERE feed = 'payment_detail'
),
debts AS (
    SELECT row_id, branch_code, cells[1] AS codigo_aluno, cells[2] AS nome, cells[3] AS email,
           cells[4] AS telefones, cells[5] AS data_vencimento, cells[6] AS conceito, cells[7] AS parcela,
           cells[8] AS valor_divida, cells[9] AS juro, cells[10] AS total_divida, cells[11] AS tipo_divida,
           cells[12] AS curso, cells[13] AS turma
    FROM current_rows WHERE feed = 'debts'
),
receivables AS (
    SELECT row_id, branch_code, cells[1] AS codigo_aluno, cells[2] AS nome, cells[3] AS telefones,
           cells[4] AS data_vencimento, cells[5] AS conceito, cells[6] AS parcela, cells[7] AS saldo,
           cells[8] AS juro, cells[9] AS valor, cells[10] AS tipo_divida, cells[11] AS curso, cells[12] AS turma
    FROM current_rows WHERE feed = 'receivables'
),
enrollments AS (
    SELECT row_id, branch_code, cells[1] AS codigo_aluno, cells[2] AS matricula, cells[3] AS nome,
           cells[4] AS curso, cells[5] AS turma, cells[6] AS ciclo, cells[7] AS data_matricula, cells[8] AS estado,
           cells[9] AS telefone, cells[10] AS data_baixa
    FROM current_rows WHERE feed = 'enrollments'
),
attendance AS (
    SELECT row_id, branch_code, cells[1] AS codigo_aluno, cells[2] AS nome, cells[3] AS documento,
           cells[4] AS telefone, cells[5] AS disciplina, cells[6] AS codigo_turma, cells[7] AS codigo_ciclo,
           cells[8] AS nome_turma, cells[9] AS data_aula, cells[10] AS horario_aula, cells[11] AS sala_aula,
           cells[12] AS professor, cells[13] AS presente
    FROM current_rows WHERE feed = 'attendance'
)
SELECT * FROM ${student_overview}
