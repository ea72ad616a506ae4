SELECT row_id AS _pos, codigo_aluno AS CodigoAluno, matricula AS Matricula, nome AS Nome,
       codigo_cobranca AS CodigoCobranca, email AS Email, conceito AS Conceito, curso AS Curso,
       parcela AS Parcela, valor AS Valor, forma_pagamento AS FormaPagamento, usuario AS Usuario,
       read_date(d.data) AS Data, estado AS Estado, documento AS Documento, endereco AS Endereco,
       bairro AS Bairro, cep AS CEP, cidade AS Cidade, unidade AS Unidade,
       unidade || '_' || codigo_cobranca AS chave_unica
FROM payment_detail d JOIN branches USING (branch_code)
