"""Synthetic inputs for each analytical job, with expected output (`gives`) hand-calculated from its intended behavior.

Each table is a header followed by `|`-delimited rows. An empty cell is null, `''` is an empty string, and a `3x`
prefix repeats a row three times. By default, IDs increment from 1 and the branch code is 1. The optional `where`
predicate filters a large result before comparison.
"""

import json

_ATTENDANCE_CASES = {
    "absence_streaks": {
        "attendance": """codigo_aluno nome_turma data_aula presente
            1 | T | 1/1/2025   | Ausente
            1 | T | 2/1/2025   | Presente
            1 | T | 02/01/2025 | Ausente
            1 | T | 3/1/2025   |
            1 | T | 1/3/2025   | Ausente
            1 | T | 2/3/2025   | ausente
            1 | T | 3/3/2025   | Ausente
            1 | T | 4/3/2025   | Ausente
            1 | T | 5/3/2025   | Ausente
            2x 1 | U | 6/3/2025 | Ausente
            1 | U | 7/3/2025   | Ausente""",
        "gives": """nome_turma first_day last_day missed_days resumed_on
            T | 2025-01-01 | 2025-03-01 | 3 | 2025-03-02
            T | 2025-03-03 | 2025-03-05 | 3 |""",
    },
    "attendance_mark_conflicts": {
        "attendance": """codigo_aluno nome_turma data_aula horario_aula presente
            1 | T | 5/3/2024   | 08:00 | Presente
            1 | T | 05/03/2024 | 08:00 | Ausente
            1 | T | 5/3/2024   | 08:00 |
            2x 1 | T | 5/3/2024 | 09:00 | Ausente
            2x 1 | T | 5/3/2024 |       | Ausente
            1 | T | 6/3/2024   | 08:00 | Ausente""",
        "gives": """data_aula horario_aula marks statuses first_status final_status final_row_id
            2024-03-05 | 08:00 | 2 | 2 | Presente | Ausente | 2
            2024-03-05 | 09:00 | 2 | 1 | Ausente  | Ausente | 5""",
    },
    "attendance_outside_enrollment": {
        "enrollments": """codigo_aluno data_matricula data_baixa
            2x 1 | 10/1/2025 | 20/1/2025
            1 | 12/1/2025 | 15/1/2025
            1 | 1/2/2025  | soon
            2 | 10/1/2025 | 5/1/2025
            3 | unknown   |""",
        "attendance": """codigo_aluno data_aula presente
            1 | 9/1/2025  | Presente
            1 | 10/1/2025 | Presente
            1 | 20/1/2025 | Presente
            2x 1 | 21/1/2025 | Presente com atraso
            1 | 22/1/2025 | presente
            1 | 1/1/2040  | Presente
            2 | 10/1/2025 | Presente
            3 | 10/1/2025 | Presente
              | 10/1/2025 | Presente""",
        "gives": """codigo_aluno data_aula reason marks
            1 | 2025-01-09 | before_enrollment | 1
            1 | 2025-01-21 | after_withdrawal  | 2
            2 | 2025-01-10 | after_withdrawal  | 1
            3 | 2025-01-10 | never_enrolled    | 1""",
    },
    "kitchen_load_cube": {
        "attendance": """branch_code codigo_aluno sala_aula data_aula horario_aula presente
            2x 1 | 1 | Cozinha | 5/1/2025 | 11:59 | Presente
            1 |   | Cozinha | 05/01/2025 | 11:59 | Presente com atraso
            2 | 1 | Cozinha | 5/1/2025   | 12:00 | Ausente
            1 | 2 | cozinha | 5/1/2025   | 12:00 | Presente
            1 | 2 | Cozinha | 5/1/2025   | 8:00  | Presente""",
        "gives": """branch_code weekday turno marks present lessons students present_per_lesson
              |   |       | 4 | 2 | 2 | 2 | 1
              | 7 |       | 4 | 2 | 2 | 2 | 1
              |   | Manha | 3 | 2 | 1 | 1 | 2
              | 7 | Manha | 3 | 2 | 1 | 1 | 2
              |   | Tarde | 1 | 0 | 1 | 1 | 0
              | 7 | Tarde | 1 | 0 | 1 | 1 | 0
            1 |   |       | 3 | 2 | 1 | 1 | 2
            1 | 7 |       | 3 | 2 | 1 | 1 | 2
            1 |   | Manha | 3 | 2 | 1 | 1 | 2
            1 | 7 | Manha | 3 | 2 | 1 | 1 | 2""",
        "where": "branch_code IS DISTINCT FROM 2",
    },
    "rolling_class_attendance": {
        "attendance": """codigo_aluno nome_turma sala_aula data_aula presente
            2x 1 | T | Cozinha | 1/1/2025 | Presente
            2 | T | Cozinha | 1/1/2025  | Presente
            2 | T | Cozinha | 31/1/2025 | Presente
            3 | T | Cozinha | 31/1/2025 | Ausente
            3 | T | Cozinha | 1/2/2025  | Justificado
            3 | T | Cozinha | 2/2/2025  | Presente com atraso
              | T | Cozinha | 3/2/2025  | Presente
            1 | T | Cozinha | 1/6/2025  | Ausente""",
        "gives": """data_aula present_30 absent_30 excused_30 presence_rate students_30
            2025-01-01 | 3 | 0 | 0 | 1   | 2
            2025-01-31 | 4 | 1 | 0 | 4/5 | 2
            2025-02-01 | 1 | 1 | 1 | 1/3 | 1
            2025-06-01 | 0 | 1 | 0 | 0   | 0""",
    },
    "room_double_bookings": {
        "attendance": """sala_aula data_aula codigo_turma horario_aula
            3x S | 5/3/2024 | 9 | 08:00 - 11:00
            S | 05/03/2024 | 10 | 10:59 - 11:00
            S | 5/3/2024   | 11 | 11:00 - 12:00
            S | 5/3/2024   | 11 | 11:30 - 12:30
            S | 5/3/2024   | 12 | 08:00 - 24:00
            S | 5/3/2024   | '' | 08:00 - 11:00
            s | 5/3/2024   | 13 | 08:00 - 11:00""",
        "gives": """sala_aula class_a time_a class_b time_b overlap_minutes
            S | 10 | 10:59 - 11:00 | 9 | 08:00 - 11:00 | 1""",
    },
    "teacher_workload": {
        "attendance": """professor codigo_aluno data_aula horario_aula
            2x P | 1 | 1/1/2025 | 08:00 - 11:00
            P | 2 | 01/01/2025 | 09:00 - 10:00
            P |   | 1/1/2025   | 10:30 - 12:00
            P | 1 | 31/1/2025  | 08:00 - 09:00
            P | 3 | 31/1/2025  | 09:00 - 09:00
            P |   | 1/2/2025   | 08:00 - 08:01
            '' | 1 | 1/2/2025  | 08:00 - 09:00""",
        "gives": """month slots teaching_days booked_minutes worked_minutes students
            2025-01-01 | 4 | 2 | 390 | 300 | 2
            2025-02-01 | 1 | 1 | 1   | 1   | 0""",
    },
}

_PAYMENT_CASES = {
    "cashier_daily_close": {
        "payment_detail": """usuario data codigo_cobranca estado forma_pagamento valor
            3x u | 1/1/2025 | 1 | confirmado | Dinheiro | 0.1
            u | 01/01/2025 | 2 | confirmado |          | 2
            u | 1/1/2025   |   | confirmado | dinheiro | 4
            u | 1/1/2025   | 2 | pendente   | Dinheiro | 8
            u | 1/1/2025   | 3 | anulado    | Dinheiro | 1,5
            u | 1/1/2025   | 4 |            | Dinheiro | 16
              | 1/1/2025   | 5 | confirmado | Dinheiro | 32""",
        "gives": """usuario pay_date line_count payments cash non_cash pending voided
            u | 2025-01-01 | 8 | 4 | 0.3 | 6 | 8 | 0""",
    },
    "class_yield": {
        "enrollments": """matricula turma
            a | T
            a | U
            b | ''
            b | T
              | T""",
        "payment_detail": """matricula codigo_aluno estado valor
            2x a | 1 | confirmado | 50
            a |   | confirmado | -10
            a | 2 | pendente   | 70
            b | 2 | confirmado | 5
              | 3 | confirmado | 6""",
        "attendance": """nome_turma codigo_aluno data_aula
            T | 1 | 1/1/2025
            T | 2 | 01/01/2025
            T |   | 2/1/2025
            T | 4 | never
            V | 1 | 1/1/2025""",
        "gives": """turma revenue payers lesson_days unpaid_students revenue_per_day
              | 11 | 2 | 0 | 0 |
            T | 90 | 1 | 2 | 1 | 45
            V | 0  | 0 | 1 | 1 | 0""",
    },
    "course_revenue_growth": {
        "payment_detail": """curso data estado conceito valor
            A | 29/2/2024 | confirmado |      | 10
            B | 1/2/2024  | confirmado |      | -10
            2x A | 1/2/2025 | confirmado | Juro | 15
            B | 1/2/2025  | confirmado | juro | 10
            A | 1/3/2025  | confirmado |      | 1
              | 1/3/2025  | confirmado |      | 1""",
        "gives": """curso month revenue interest branch_share prior_revenue growth_factor
            A | 2024-02-01 | 10  | 0  |     |     |
            B | 2024-02-01 | -10 | 0  |     |     |
            A | 2025-02-01 | 30  | 30 | 3/4 | 10  | 3
            B | 2025-02-01 | 10  | 0  | 1/4 | -10 |
            A | 2025-03-01 | 1   | 0  | 1   |     |""",
    },
    "duplicate_payments": {
        "payment_ledger": """codigo_cobranca documento estado data_pagamento valor
            2x z | 1-2 | confirmado | 1/1/2025 | 5
            b | 12   | confirmado | 1/1/2025 | 5.00
            c | 12   | confirmado | 4/1/2025 | 5
            d | 12   | confirmado | 8/1/2025 | 5
            e | 12   | anulado    | 8/1/2025 | 5
            e | 12   | confirmado | 8/1/2025 | 5
              | 12   | confirmado | 8/1/2025 | 5
            f | 00-0 | confirmado | 8/1/2025 | 5
            g | 00-0 | confirmado | 8/1/2025 | 5""",
        "gives": """codigo_cobranca previous_code payer valor days_apart
            b | z | 12 | 5 | 0
            c | b | 12 | 5 | 3""",
    },
    "orphan_payment_attribution": {
        "payment_ledger": """codigo_cobranca estado documento nome valor
            a | confirmado | 1.1 | Bia | 5
            b | confirmado | 22  | Bia | x
            c | confirmado | 00  | Bia | 7
            d | confirmado | 99  | ''  | 8
              | confirmado | 11  | Ana | 9
            e | pendente   | 11  | Ana | 9""",
        "payment_detail": """codigo_cobranca codigo_aluno documento nome
            2x | 1 | 11 | Ana
            z | 2 | 22 | ''""",
        "attendance": """branch_code codigo_aluno documento nome
            1 | 3 | 2-2 | Caio
            1 | 4 | 00  | Bia
            2 | 5 | 11  | Bia""",
        "gives": """row_id valor matched_by candidates codigo_aluno
            1 | 5 | document | 1 | 1
            2 |   | document | 2 |
            3 | 7 | name     | 1 | 4
            4 | 8 | none     | 0 |""",
    },
    "payment_amount_outliers": {
        "payment_detail": """curso conceito valor
            A | Mensalidade | 150.01
            A | Mensalidade | 150
            8x A | Mensalidade | 100
            B | Mensalidade | 201
            B | Mensalidade | 200
            4x B | Mensalidade | 80
            B | Mensalidade | 100
            3x B | Mensalidade | 120
            C | Mensalidade | 9000
            8x C | Mensalidade | 1
            C | Mensalidade | 1,0
            C | Juro | 1""",
        "gives": """row_id curso valor median spread
            1  | A | 150.01 | 100 | 0
            11 | B | 201    | 100 | 20""",
    },
    "payment_audit_sample": {
        "payment_ledger": """estado valor
            confirmado | 4999.99
            confirmado | 0.01
            confirmado | 0.01
            confirmado | -100
            anulado    | 20000
            confirmado | 19999.99
            confirmado | 9999.99""",
        "gives": """row_id valor running_total hits
            2 | 0.01     | 5000  | 1
            6 | 19999.99 | 25000 | 2""",
    },
    "payment_feed_disagreements": {
        "payment_ledger": """codigo_cobranca nome estado
            2x a | Ana | ok
            b | Ana |
            c | Ana |
              | Ana |
            d | Ana |""",
        "payment_detail": """codigo_cobranca codigo_aluno nome estado
            a |   | ANA |
            b | 1 | Ana |
            b | 2 | Bia | ok
            c | 1 | Ana |
            c |   | Bia |
              | 1 | Bia |""",
        "gives": """row_id nome_adm nome_rel estado_adm estado_rel differing_fields students
            1 | Ana | ANA | ok | | 2 | 0
            2 | Ana | ANA | ok | | 2 | 0
            3 | Ana | Ana |    | | 0 | 2""",
    },
    "payment_lines_typed": {
        "branches": "unidade\nA",
        "payment_detail": """branch_code codigo_cobranca nome data parcela valor
            1 | 7 | '' | 5/3/2024  | 2  | -1.50
            1 |   |    | 30/2/2024 | '' | 1,50
            2 | 8 |    | 5/3/2024  | 2  | 1""",
        "gives": """row_id unidade chave_unica nome data parcela valor lost_cells
            1 | A | A_7 | '' | 2024-03-05 | 2 | -1.5 | 0
            2 | A |     |    |            |   |      | 2""",
    },
    "payment_punctuality": {
        "payment_ledger": """estado forma_pagamento data_pagamento data_vencimento
            confirmado | Pix | 8/1/2025  | 10/1/2025
            confirmado | Pix | 10/1/2025 | 10/1/2025
            confirmado | Pix | 11/1/2025 | 10/1/2025
            confirmado | Pix | 20/1/2025 | 10/1/2025
            confirmado | Pix | 20/1/2025 | ''
            confirmado | pix | 9/1/2025  | 10/1/2025
            confirmado |     | 9/1/2025  | 10/1/2025""",
        "gives": """forma_pagamento payments on_time_share mean_late_days median_delay p90_delay
            Pix | 4 | 1/2 | 5.5 | 0  | 10
            pix | 1 | 1   |     | -1 | -1""",
    },
    "payment_reconciliation": {
        "payment_ledger": "codigo_cobranca valor\n 7 | 0.3\n 07 | x\n 2x 8 | 1\n | 5",
        "payment_detail": "codigo_cobranca valor\n 7 | 0.1\n 7 | 0.2\n 8 | 1\n 9 | 0\n | 5",
        "gives": """codigo_cobranca ledger_rows detail_rows ledger_amount detail_amount difference verdict
            7  | 1 | 2 | 0.3 | 0.3 | 0 | equal
            07 | 1 | 0 | 0   | 0   | 0 | ledger_only
            8  | 2 | 1 | 2   | 1   | 1 | differs
            9  | 0 | 1 | 0   | 0   | 0 | detail_only""",
    },
    "revenue_rollup": {
        "payment_ledger": """estado forma_pagamento data_pagamento valor
            2x confirmado | Pix | 31/1/2025 | 10
            confirmado |     | 1/1/2025 | -5
            confirmado | Pix | 1/2/2025 | 1
            confirmado | Pix | 1/2/2025 | ''
            Confirmado | Pix | 1/2/2025 | 1""",
        "gives": """depth branch_code pay_year pay_month forma_pagamento payments amount mean_amount
            0 |   |      |   |     | 4 | 16 | 4
            1 | 1 |      |   |     | 4 | 16 | 4
            2 | 1 | 2025 |   |     | 4 | 16 | 4
            3 | 1 | 2025 | 1 |     | 3 | 15 | 5
            3 | 1 | 2025 | 2 |     | 1 | 1  | 1
            4 | 1 | 2025 | 1 |     | 1 | -5 | -5
            4 | 1 | 2025 | 1 | Pix | 2 | 20 | 10
            4 | 1 | 2025 | 2 | Pix | 1 | 1  | 1""",
    },
    "tuition_plan_audit": {
        "enrollments": "matricula turma\n m | T\n m | U",
        "payment_detail": """matricula codigo_aluno conceito estado codigo_cobranca parcela
            2x m | 1 | Mensalidade | confirmado | a | 1
            m | 1 | Mensalidade | confirmado | b | 2
            m | 1 | Mensalidade | confirmado |   | 2.0
            m | 1 | Mensalidade | pendente   | c | 3
            m | 1 | Mensalidade | confirmado | d | 4
            x | 1 | Mensalidade | confirmado | e | 5""",
        "debts": "codigo_aluno turma conceito parcela\n 1 | T | Mensalidade | 4\n 1 | T | Mensalidade | 4.5",
        "receivables": """codigo_aluno turma conceito parcela
            1 | T | Mensalidade | 4
            1 | T | Mensalidade | 10
            1 | T | Mensalidade | 0
            1 | '' | Mensalidade | 1""",
        "gives": """turma parcela payments open_as skipped_before finding
            T | 1  | 1 |          | 0 | ok
            T | 2  | 2 |          | 0 | paid_twice
            T | 4  | 1 | overdue  | 1 | paid_and_open
            T | 10 | 0 | expected | 5 | after_gap""",
    },
}

_DEBT_SNAPSHOT_ROWS = """branch_code run_date codigo_aluno data_vencimento conceito valor_divida
    2x 1 | 2025-01-31 | 1 | 1/1/2025 |  | 5
    1 | 2025-01-31 | 2 | 31/12/2024 |      | 7
    1 | 2025-01-31 | 3 | 30/1/2025  |      | 8
    1 | 2025-01-31 | 4 | 31/1/2025  |      | 9
    2 | 2025-02-28 | 1 | 1/1/2025   |      | 1
    1 | 2025-03-31 | 1 | 01/01/2025 |      | 10.0
    1 | 2025-03-31 | 4 | 31/1/2025  |      | x
    1 | 2025-03-31 | 5 | 31/3/2025  |      | 2
    1 | 2025-03-31 | 2 | 31/12/2024 | Juro | 7"""

_DEBT_CASES = {
    "cash_flow_outlook": {
        "receivables": """codigo_aluno data_vencimento conceito saldo
            1 | 30/6/2025 |      | 100
            2x 1 | 1/8/2025 |    | 5
              | 31/8/2025 | juro | x
            2 | 1/10/2025 |      | 1
            2 | 1/12/2025 | Juro | 1""",
        "gives": """month installments students expected cumulative
            2025-07-01 | 0 | 0 | 0  | 0
            2025-08-01 | 3 | 1 | 10 | 10
            2025-09-01 | 0 | 0 | 0  | 10
            2025-10-01 | 1 | 1 | 1  | 11""",
    },
    "credit_allocation": {
        "payment_ledger": """codigo_cobranca estado data_pagamento saldo
            a | confirmado | unknown  | 25
            b | confirmado | 1/1/2025 | 30
            c | confirmado | 1/1/2025 | 70
            c | confirmado | 1/1/2020 | 500
            d | pendente   | 1/1/2020 | 500
            e | confirmado | 1/1/2020 | 500""",
        "payment_detail": "codigo_cobranca codigo_aluno\n a | 1\n b | 1\n c | 1\n c | 2\n d | 1\n e |\n e | 1",
        "debts": """codigo_aluno data_vencimento conceito valor_divida
            1 |          |      | 40
            2x 1 | 1/2/2025 |   | 50
            1 | 1/1/2020 | Juro | 50
            1 | 1/1/2020 |      | 0
            2 | 1/1/2020 |      | 50""",
        "gives": """ledger_row_id debt_row_id codigo_aluno amount debt_left
            2 | 2 | 1 | 30 | 20
            3 | 2 | 1 | 20 | 0
            3 | 3 | 1 | 50 | 0
            1 | 1 | 1 | 25 | 15""",
    },
    "debt_aging": {
        "debts": """codigo_aluno data_vencimento conceito valor_divida juro
            1 | 30/6/2025  |      | 1 |
            1 | 29/6/2025  |      | 2 | 0.5
            1 | 31/5/2025  |      | x | 0.5
              | 30/5/2025  |      | 4 |
            1 | 1/4/2025   |      | 5 |
            1 | 31/3/2025  |      | 6 |
            2 | 1/1/2025   |      | 7 |
            1 | 31/12/2024 |      | 8 |
            1 | ''         |      | 9 |
            1 | ''         | Juro | 9 |""",
        "gives": """curso band installments students amount interest
            | not_due  | 1 | 1 | 1  | 0
            | 1-30     | 2 | 1 | 2  | 1
            | 31-60    | 1 | 0 | 4  | 0
            | 61-90    | 1 | 1 | 5  | 0
            | 91-180   | 2 | 2 | 13 | 0
            | over_180 | 1 | 1 | 8  | 0
            | undated  | 1 | 1 | 9  | 0""",
    },
    "debt_recovery_close": {
        "debt_snapshots": _DEBT_SNAPSHOT_ROWS
        + "\n 2 | 2025-04-30 | 1 | 1/1/2025 | | 1",
        "payment_detail": """codigo_aluno estado conceito data
            2x 2 | confirmado |  | 31/1/2025
            3 | confirmado |      | 30/1/2025
            3 | confirmado |      | 1/4/2025
            3 | confirmado | Juro | 1/3/2025
            3 | pendente   |      | 1/3/2025""",
        "gives": """branch_code previous_run opening new_debt adjusted recovered unexplained closing
            1 | 2025-01-31 | 34 | 2 | -9 | 7 | 8 | 12
            2 | 2025-02-28 | 1  | 0 | 0  | 0 | 0 | 1""",
    },
    "debt_roll_rates": {
        "debt_snapshots": _DEBT_SNAPSHOT_ROWS,
        "gives": """branch_code run_date from_stage to_stage students share
            1 | 2025-01-31 | 0 | 2 | 1 | 1
            1 | 2025-01-31 | 1 | 0 | 1 | 1/2
            1 | 2025-01-31 | 1 | 3 | 1 | 1/2
            1 | 2025-01-31 | 2 | 0 | 1 | 1""",
    },
    "debt_snapshot_changes": {
        "debt_snapshots": _DEBT_SNAPSHOT_ROWS,
        "gives": """run_date previous_run codigo_aluno change old_amount new_amount
            2025-03-31 | 2025-01-31 | 2 | cleared | 7 |
            2025-03-31 | 2025-01-31 | 3 | cleared | 8 |
            2025-03-31 | 2025-01-31 | 4 | altered | 9 | 0
            2025-03-31 | 2025-01-31 | 5 | new     |   | 2""",
    },
    "delinquency_by_due_month": {
        "payment_ledger": """estado data_vencimento valor
            confirmado | 31/1/2024 | 30
            confirmado | 1/1/2025  | -10
            pendente   | 1/1/2025  | 99""",
        "debts": """data_vencimento conceito valor_divida
            2x 1/12/2024 |  | 5
            1/1/2025 |      | 10
            1/2/2025 | Juro | 10""",
        "gives": """due_month collected overdue delinquency delinquency_12m
            2024-01-01 | 30  | 0  | 0 | 0
            2024-12-01 | 0   | 10 | 1 | 1/4
            2025-01-01 | -10 | 10 |   | 2""",
    },
    "top_debtors": {
        "debts": """codigo_aluno nome data_vencimento conceito valor_divida
            9  | Ana | 2/1/2025 |      | 40
            9  |     | 1/1/2025 |      | x
            10 | Bia | never    |      | 40
            10 | Eva | 1/1/2020 | Juro | 40
            11 | Ivo |          |      | -5
               | Rui |          |      | 99"""
        + "".join(f"\n s{student:02} | | | | 1" for student in range(20)),
        "gives": """place codigo_aluno nome owed branch_share oldest_due
            1  | 10  | Bia | 40 | 0.4  |
            2  | 9   |     | 40 | 0.4  | 2025-01-01
            20 | s17 |     | 1  | 0.01 |""",
        "where": "place NOT BETWEEN 3 AND 19",
    },
    "uncounted_receivables": {
        "debts": """branch_code codigo_aluno data_vencimento conceito
            2 |   | 10/3/2025 |
            1 | 1 | 1/3/2025  |
            1 | 2 | ''        |
            1 | 1 | 1/9/2025  | Juro""",
        "receivables": """codigo_aluno data_vencimento saldo
            1 | 10/3/2025  | 5
              | 11/3/2025  | x
            1 | never      | 7
            1 | 11/3/2025  | 8
            1 | 01/03/2025 | 8
            2 |            | 8""",
        "gives": """row_id data_vencimento saldo reason
            1 | 2025-03-10 | 5 | not_in_debts
            2 | 2025-03-11 |   | no_student
            3 |            | 7 | no_date""",
    },
}

_SCHOOL_TABLES = {
    "branches": "branch_code unidade\n 1 | A\n 2 | B\n 3 | C",
    "enrollments": """codigo_aluno matricula nome curso estado
        1 | a | Ana  | Gastronomia | habilitada
        1 | b | Anna | Gastronomia | habilitada
        2 | c | Bia  | Gastronomia | habilitada
        3 | d | Caio | Gastronomia | habilitada
        4 | e | Davi | Gastronomia | habilitada
        5 | f | Eva  | Sushi       | habilitada""",
    "attendance": """codigo_aluno nome_turma sala_aula data_aula presente
        1 | T | Cozinha | 30/5/2025 | Presente
        1 | U | Cozinha | 30/6/2025 | Ausente
        2 | T | Cozinha | 31/5/2025 | Presente
        3 | T | Cozinha | 30/6/2025 | Justificado""",
    "payment_ledger": "codigo_cobranca estado valor\n 7 | confirmado | 30\n 8 | confirmado | 500",
    "payment_detail": """codigo_cobranca codigo_aluno estado conceito data valor
        7 | 1 | confirmado |      | 1/6/2025 | 10
        7 | 2 | confirmado |      | never    | -5
        7 | 1 | confirmado | Juro | 1/6/2025 | 25""",
    "debts": """branch_code codigo_aluno parcela data_vencimento valor_divida
        2x 1 | 1 | 1 | 1/6/2025 | 15
        1 | 2 | 1 | 1/5/2025 | 5
        2x 1 | 4 | 1 | 1/5/2025 | x
        2 |   | 1 | 1/7/2025 | 1""",
    "receivables": "codigo_aluno data_vencimento saldo\n 1 | 1/6/2025 | 1\n 1 | 30/6/2025 | 20\n 1 | 2/7/2025 | 40",
}

_STUDENT_CASES = {
    "branch_scorecard": {
        **_SCHOOL_TABLES,
        "gives": """Unidade active_students debtors paid overdue upcoming recent_presence paid_rank
            A | 4 | 2 | 30 | 35 | 40 | 1/3 | 1
            B | 0 | 0 | 0  | 0  | 0  |     | 2
            C | 0 | 0 | 0  | 0  | 0  |     | 2""",
    },
    "students_at_risk": {
        **_SCHOOL_TABLES,
        "gives": """CodigoAluno Contratos_ativos last_presence days_away Valor_Vencido Qt_Parcelas_Vencidas reason
            1 | 2 | 2025-05-30 | 31 | 30 | 2 | both
            3 | 1 |            |    | 0  | 0 | absent
            4 | 1 |            |    | 0  | 2 | behind""",
    },
    "student_balance_sheet": {
        **_SCHOOL_TABLES,
        "gives": """codigo_aluno paid overdue upcoming total overdue_share
            1 | 10 | 30 | 60 | 100 | 0.3
            2 | -5 | 5  | 0  | 0   |
            4 | 0  | 0  | 0  | 0   |""",
    },
    "student_statement": {
        **_SCHOOL_TABLES,
        "gives": """codigo_aluno line_no kind row_id entry_date amount paid_so_far open_so_far
            1 | 1 | paid     | 1 | 2025-06-01 | 10 | 10 | 0
            1 | 2 | overdue  | 1 | 2025-06-01 | 15 | 10 | 15
            1 | 3 | overdue  | 2 | 2025-06-01 | 15 | 10 | 30
            1 | 4 | upcoming | 3 | 2025-07-02 | 40 | 10 | 70
            2 | 1 | overdue  | 3 | 2025-05-01 | 5  | 0  | 5""",
    },
    "duplicate_student_candidates": {
        "enrollments": """branch_code codigo_aluno nome
            1 | 9  | Someone Else
            1 | 9  | ANNA   Lúz
            1 | 9  |
            1 | 10 | anna lúz
            1 | 11 | Ana Luz
            1 | 12 | Naa Luz
            2 | 13 | Anna Luz
            1 | 14 | ''
            1 | 15 | A""",
        "gives": """codigo_a codigo_b name_a name_b distance
            10 | 9  | anna luz | anna luz | 0
            10 | 11 | anna luz | ana luz  | 1
            11 | 9  | ana luz  | anna luz | 1""",
    },
    "former_student_erasure": {
        "enrollments": """codigo_aluno nome estado data_matricula data_baixa
            1 | Ana  | finalizada | 1/1/2020 | 30/6/2024
            2 | Bia  | finalizada | 1/1/2020 | 1/7/2024
            3 | Caio | HABILITADA | 1/1/2020 |
            4 | Davi |            | never    |
            5 | Eva  |            | 1/1/2020 |""",
        "receivables": "codigo_aluno conceito\n 5 | Juro",
        "attendance": "codigo_aluno nome data_aula\n 1 | Ana | never\n | Ivo | 1/1/2020",
        "payment_detail": "codigo_cobranca codigo_aluno nome\n a | 1 | Ana\n b | 1 | Ana\n b | | Ivo\n | 1 | Ana",
        "payment_ledger": "codigo_cobranca nome\n a | Ana\n b | Ana\n | Ana",
        "gives": """feed row_id erased nome
            enrollments    | 1 | true |
            attendance     | 1 | true |
            payment_detail | 1 | true |
            payment_detail | 2 | true |
            payment_detail | 4 | true |
            payment_ledger | 1 | true |""",
        "where": "erased OR nome IS NULL",
    },
    "student_identity_clusters": {
        "payment_detail": """branch_code codigo_aluno documento email
            1 | 9  | 1.2 |
            2 | 1  | 12  | A@x
            1 | 20 | 000 | none
            1 | 21 | 000 | none""",
        "debts": "codigo_aluno email\n 2x 10 | a@X",
        "attendance": "branch_code codigo_aluno documento"
        + "".join(f"\n 3 | {student} | 33" for student in range(10))
        + "".join(f"\n 4 | {student} | 44" for student in range(11)),
        "gives": """branch_code codigo_aluno person_branch person_code person_size
            1 | 9  | 1 | 10 | 3
            1 | 10 | 1 | 10 | 3
            2 | 1  | 1 | 10 | 3
            1 | 20 | 1 | 20 | 1
            1 | 21 | 1 | 21 | 1
            3 | 5  | 3 | 0  | 10
            4 | 5  | 4 | 5  | 1""",
        "where": "branch_code < 3 OR codigo_aluno = '5'",
    },
    "student_phone_list": {
        "enrollments": "codigo_aluno telefone\n 2x 1 | (01) 2345-6789 / 99 99999-9999\n | 0123456789",
        "debts": "codigo_aluno telefones\n 1 | 99999999999;123456789,0000000000,123456789012;5555555555",
        "attendance": "branch_code codigo_aluno telefone\n 2 | 1 | 0123456789\n 2 | 2 |",
        "gives": """branch_code phone feeds preference shared_by
            1 | 99999999999 | 2 | 1 | 1
            1 | 0123456789  | 1 | 2 | 2
            1 | 5555555555  | 1 | 3 | 1
            2 | 0123456789  | 1 | 1 | 2""",
    },
}

_ENROLLMENT_ROWS = """codigo_aluno matricula curso data_matricula data_baixa
    1 | a | A | 30/5/2025 | 31/5/2025
    2 | b | A | 30/5/2025 | 2/6/2025
    3 | c | A | 31/5/2025 | 1/1/2025
    4 | d | A | 31/5/2025 | never
    4 | d | B | 1/1/2025  | 1/1/2025
    1 | e | C | 29/6/2025 | 1/7/2025
    1 | f | C | 29/6/2025 | 30/6/2025
    5 |   | A | 1/1/2025  |"""

_ENROLLMENT_CASES = {
    "cohort_retention": {
        "enrollments": _ENROLLMENT_ROWS,
        "gives": """cohort months_since cohort_size retained retention
            2025-05-01 | 0 | 4 | 2 | 1/2
            2025-05-01 | 1 | 4 | 1 | 1/4
            2025-06-01 | 0 | 2 | 1 | 1/2""",
    },
    "course_progression": {
        "enrollments": _ENROLLMENT_ROWS,
        "gives": """from_course to_course step_count students share mean_gap_days
            A | C | 1 | 1 | 1/4 | 30
            C | C | 1 | 1 | 1/2 | 0""",
    },
    "daily_headcount": {
        "enrollments": _ENROLLMENT_ROWS,
        "gives": """curso day enrolled withdrawn headcount
            A | 2025-05-30 | 2 | 0 | 2
            A | 2025-05-31 | 2 | 2 | 2
            A | 2025-06-01 | 0 | 0 | 2
            A | 2025-06-02 | 0 | 1 | 1
            B | 2025-01-01 | 1 | 1 | 0
            C | 2025-06-29 | 2 | 0 | 2
            C | 2025-06-30 | 0 | 1 | 1
            C | 2025-07-01 | 0 | 1 | 0""",
    },
    "omitted_withdrawals": {
        "branches": "unidade\nS",
        "enrollments": _ENROLLMENT_ROWS,
        "gives": "Curso withdrawals omitted\n A | 3 | 1\n B | 1 | 0\n C | 2 | 2",
    },
    "withdrawal_survival": {
        "enrollments": _ENROLLMENT_ROWS,
        "gives": """curso days at_risk withdrawals survival
            A | 1 | 3 | 1 | 2/3
            A | 3 | 2 | 1 | 1/3
            C | 1 | 2 | 1 | 1/2""",
    },
    "withdrawal_last_activity": {
        "enrollments": "codigo_aluno data_baixa\n 1 | 10/1/2025\n 1 | 5/1/2025\n 1 | 1/1/2025\n 1 | ''\n | 1/1/2025",
        "attendance": """codigo_aluno data_aula presente
            1 | 5/1/2025  | Presente com atraso
            1 | 9/1/2025  | presente
            1 | 11/1/2025 | Presente""",
        "payment_detail": """codigo_aluno estado data valor
            1 | confirmado | 2/1/2025  | x
            2x 1 | confirmado | 10/1/2025 | 4
            1 | anulado    | 10/1/2025 | 4""",
        "gives": """row_id last_presence silent_days last_payment last_amount
            1 | 2025-01-05 | 5 | 2025-01-10 | 8
            2 | 2025-01-05 | 0 | 2025-01-02 | 0
            3 |            |   |            |""",
    },
}


def _build_page_body(*first_cells: str) -> str:
    return json.dumps({"aaData": [[cell, *[""] * 9] for cell in first_cells]})


_PAGE_ROWS = f"""page_id feed branch_code run_date body
    1 | enrollments | 1 | 2025-06-23 | {_build_page_body(*"123456789")}
    2 | enrollments | 1 | 2025-06-30 | <html>
    2x 3 | enrollments | 2 | 2025-06-30 | {_build_page_body("1/1/2025", "2/1/2025", "a", "b", "1", "")}
    4 | enrollments | 2 | 2025-06-30 | {{}}
    5 | enrollments | 3 | 2025-06-30 | {_build_page_body(*"abcd")}"""

_QUALITY_CASES = {
    "catch_all_accounts": {
        "attendance": "branch_code codigo_aluno\n 395x 1 | 1\n 4x 1 | 2\n 2 | 1\n 50x 1 |",
        "gives": """feed branch_code codigo_aluno estimated_rows feed_rows
            attendance | 1 | 1 | 395 | 400
            attendance | 1 | 2 | 4   | 400""",
    },
    "feed_freshness": {
        "branches": "branch_code unidade\n 1 | A\n 2 | B\n 3 | C\n 4 | D",
        "report_pages": _PAGE_ROWS,
        "gives": """unidade run_date days_behind sound_pages bad_pages row_count status
            A | 2025-06-23 | 7 | 1 | 0 | 9 | stale
            B | 2025-06-30 | 0 | 1 | 1 | 6 | doubtful
            C | 2025-06-30 | 0 | 1 | 0 | 4 | fresh
            D |            |   | 0 | 0 | 0 | missing""",
        "where": "feed = 'enrollments'",
    },
    "feed_quality_profile": {
        "payment_detail": "nome data\n ç😀 | 9/1/2025\n '' | 10/1/2025\n 2x | 2025-01-01\n | ''",
        "gives": """column_name row_count null_cells empty_cells max_length bad_dates min_date max_date
            nome | 5 | 3 | 1 | 2  |   |            |
            data | 5 | 0 | 1 | 10 | 2 | 2025-01-09 | 2025-01-10
            cep  | 5 | 5 | 0 |    |   |            |""",
        "where": "column_name IN ('nome', 'data', 'cep')",
    },
    "misbound_column_check": {
        "report_pages": _PAGE_ROWS,
        "gives": """branch_code cell_pos usual_shape found_shape filled_cells found_cells
            2 | 0 | number | date | 5 | 2""",
    },
    "strict_rule_violations": {
        "payment_ledger": "data_pagamento valor\n 2025-01-01 | ''\n '' |",
        "debts": "conceito valor_divida\n Juro | x\n | 1.234,50",
        "receivables": "conceito saldo parcela\n juro | 1 | 1/2",
        "attendance": "nome horario_aula\n a | 8:00\n a |\n a | 99",
        "gives": """feed row_id column_name cell violation
            payment_ledger | 1 | data_pagamento | 2025-01-01 | bad_date
            payment_ledger | 1 | valor          | ''         | bad_number
            debts          | 2 | valor_divida   | 1.234,50   | bad_number
            receivables    | 1 | parcela        | 1/2        | bad_number
            attendance     | 1 | horario_aula   | 8:00       | bad_hour
            attendance     | 2 | horario_aula   |            | bad_hour""",
    },
}

CASES = (
    _ATTENDANCE_CASES
    | _PAYMENT_CASES
    | _DEBT_CASES
    | _STUDENT_CASES
    | _ENROLLMENT_CASES
    | _QUALITY_CASES
)
