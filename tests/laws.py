"""Invariants that each job's `result` must satisfy for any input, expressed as DuckDB SQL predicates."""

from caderneta.catalog import SQL_MACROS


def _no_row_matches(condition: str) -> str:
    return f"NOT EXISTS (SELECT 1 FROM (SELECT {condition} AS broken FROM result) WHERE broken)"


def _holds_per_group(keys: str, condition: str) -> str:
    return f"NOT EXISTS (SELECT 1 FROM result GROUP BY {keys} HAVING NOT ({condition}))"


def _sum_equals_row_count(column: str, from_clause: str) -> str:
    return f"(SELECT coalesce(sum({column}), 0) FROM result) = (SELECT count(*) FROM {from_clause})"


def _key(columns: str) -> str:
    return _holds_per_group(columns, "count(*) = 1")


def _same_rows(left: str, right: str) -> str:
    return f"NOT EXISTS (({left}) EXCEPT ALL ({right})) AND NOT EXISTS (({right}) EXCEPT ALL ({left}))"


def _all_of(*conditions: str) -> str:
    return " AND ".join(conditions)


def _read(data_type: str, column: str) -> str:
    return SQL_MACROS[f"read_{data_type}"].replace("@", column)


_AUDITED_PAYMENTS_SQL = f"""(
    SELECT row_id, branch_code, {_read("number", "valor")} AS amount FROM payment_ledger
    WHERE estado = 'confirmado' AND amount > 0
)"""

_DEBT_PER_RUN_SQL = f"""(
    SELECT branch_code, run_date, coalesce(sum({_read("number", "valor_divida")}) FILTER (
        codigo_aluno IS NOT NULL AND {_read("date", "data_vencimento")} IS NOT NULL AND conceito IS DISTINCT FROM 'Juro'
    ), 0) AS total
    FROM debt_snapshots GROUP BY branch_code, run_date
)"""

INVARIANTS = {
    "absence_streaks": _no_row_matches(
        "first_day <= lag(resumed_on) OVER (PARTITION BY branch_code, codigo_aluno, nome_turma ORDER BY first_day)"
    ),
    "attendance_mark_conflicts": _no_row_matches(
        "marks < 2 OR statuses NOT BETWEEN 1 AND marks OR (statuses = 1 AND first_status <> final_status)"
    ),
    "attendance_outside_enrollment": _holds_per_group(
        "branch_code, codigo_aluno",
        "bool_or(reason = 'never_enrolled') = bool_and(reason = 'never_enrolled')",
    ),
    "branch_scorecard": _all_of(
        _same_rows("SELECT Unidade FROM result", "SELECT unidade FROM branches"),
        _no_row_matches(
            "paid_rank <> rank() OVER (ORDER BY paid DESC) OR recent_presence NOT BETWEEN 0 AND 1"
        ),
    ),
    "cash_flow_outlook": _holds_per_group(
        "branch_code", "abs(arg_max(cumulative, month) - sum(expected)) < 1e-3"
    ),
    "cashier_daily_close": _all_of(
        _sum_equals_row_count(
            "line_count",
            f"payment_detail WHERE usuario IS NOT NULL AND {_read('date', 'data')} IS NOT NULL",
        ),
        _no_row_matches("payments > line_count"),
    ),
    "catch_all_accounts": _holds_per_group(
        "feed",
        "sum(estimated_rows) <= min(feed_rows) AND 200 * min(estimated_rows) >= max(feed_rows)",
    ),
    "cohort_retention": _no_row_matches(
        "retained > lag(retained) OVER (PARTITION BY branch_code, cohort ORDER BY months_since)"
    ),
    "course_progression": _holds_per_group("from_course", "sum(share) <= 1 + 1e-9"),
    "course_revenue_growth": _all_of(
        _holds_per_group("branch_code, month", "abs(sum(branch_share) - 1) < 1e-6"),
        _no_row_matches(
            "(growth_factor IS NOT NULL) <> coalesce(prior_revenue > 0, false)"
        ),
    ),
    "credit_allocation": _holds_per_group(
        "debt_row_id",
        "abs(sum(amount) + min(debt_left) - max(amount + debt_left)) < 1e-6",
    ),
    "daily_headcount": _holds_per_group(
        "branch_code, curso",
        "min(headcount) >= 0 AND arg_max(headcount, day) = sum(enrolled - withdrawn)",
    ),
    "debt_aging": _sum_equals_row_count(
        "installments", "debts WHERE conceito IS DISTINCT FROM 'Juro'"
    ),
    "debt_recovery_close": _no_row_matches(
        "abs(opening + new_debt + adjusted - recovered - unexplained - closing) > 1e-3"
    ),
    "debt_roll_rates": _holds_per_group(
        "branch_code, run_date, from_stage", "abs(sum(share) - 1) < 1e-9"
    ),
    "debt_snapshot_changes": f"""NOT EXISTS (
        SELECT 1
        FROM (
            SELECT *, total - lag(total) OVER (PARTITION BY branch_code ORDER BY run_date) AS rise FROM {_DEBT_PER_RUN_SQL}
        ) LEFT JOIN (
            SELECT branch_code, run_date, sum(coalesce(new_amount, 0) - coalesce(old_amount, 0)) AS listed
            FROM result GROUP BY ALL
        ) USING (branch_code, run_date)
        WHERE abs(rise - coalesce(listed, 0)) > 1e-3
    )""",
    "delinquency_by_due_month": _no_row_matches(
        "abs(delinquency - overdue / nullif(collected + overdue, 0)) > 1e-6"
    ),
    "duplicate_payments": _no_row_matches("codigo_cobranca = previous_code"),
    "duplicate_student_candidates": _all_of(
        _key("branch_code, codigo_a, codigo_b"),
        _no_row_matches("codigo_a >= codigo_b OR (distance = 0) <> (name_a = name_b)"),
    ),
    "feed_quality_profile": _no_row_matches(
        "null_cells + empty_cells + coalesce(bad_dates, 0) > row_count"
    ),
    "kitchen_load_cube": _holds_per_group(
        "branch_code IS NULL, weekday IS NULL, turno IS NULL",
        "sum(marks) = (SELECT max(marks) FROM result) AND sum(lessons) = (SELECT max(lessons) FROM result)",
    ),
    "misbound_column_check": _no_row_matches(
        "usual_shape = found_shape OR filled_cells < 5 OR 3 * found_cells < filled_cells"
    ),
    "orphan_payment_attribution": _all_of(
        _key("row_id"),
        _no_row_matches(
            "(candidates = 1) <> (codigo_aluno IS NOT NULL) OR (candidates = 0) <> (matched_by = 'none')"
        ),
    ),
    "payment_amount_outliers": _no_row_matches(
        "abs(valor - median) <= greatest(5 * spread, abs(median) / 2)"
    ),
    "payment_audit_sample": _all_of(
        f"NOT EXISTS (SELECT 1 FROM {_AUDITED_PAYMENTS_SQL} ANTI JOIN result USING (row_id) WHERE amount >= 10000)",
        _same_rows(
            "SELECT branch_code, sum(hits) FROM result GROUP BY 1",
            f"SELECT branch_code, floor(sum(amount) + 5000)::HUGEINT // 10000 AS points FROM {_AUDITED_PAYMENTS_SQL}"
            " GROUP BY 1 HAVING points > 0",
        ),
    ),
    "payment_feed_disagreements": _all_of(
        _key("row_id"), _no_row_matches("differing_fields = 0 AND students <= 1")
    ),
    "payment_lines_typed": _same_rows(
        "SELECT row_id FROM result",
        "SELECT row_id FROM payment_detail SEMI JOIN branches USING (branch_code)",
    ),
    "payment_punctuality": _no_row_matches(
        "median_delay > p90_delay OR (median_delay <= 0) <> (on_time_share >= 0.5)"
        " OR (mean_late_days IS NULL) <> (on_time_share = 1)"
    ),
    "payment_reconciliation": " AND ".join(
        _sum_equals_row_count(
            f"{side}_rows", f"payment_{side} WHERE codigo_cobranca IS NOT NULL"
        )
        for side in ("ledger", "detail")
    ),
    "publication_change_log": _no_row_matches(
        "row_count - added + removed <> lag(row_count, 1, 0) OVER (PARTITION BY table_name, unidade ORDER BY run_date)"
    ),
    "revenue_rollup": _holds_per_group(
        "depth", "sum(payments) = (SELECT payments FROM result WHERE depth = 0)"
    ),
    "rolling_class_attendance": _no_row_matches(
        "students_30 > present_30 OR (students_30 = 0) <> (presence_rate = 0)"
    ),
    "room_double_bookings": _no_row_matches(
        "class_a >= class_b OR overlap_minutes < 1"
    ),
    "strict_rule_violations": _key("feed, row_id, column_name"),
    "student_balance_sheet": _all_of(
        _key("branch_code, codigo_aluno"),
        _no_row_matches(
            "abs(paid + overdue + upcoming - total) > 1e-6 + 1e-12 * abs(total)"
        ),
    ),
    "student_identity_clusters": _holds_per_group(
        "person_branch, person_code", "count(*) = min(person_size)"
    ),
    "student_phone_list": _all_of(
        _holds_per_group("phone", "count(*) = min(shared_by)"),
        _no_row_matches(
            "preference <> rank() OVER (PARTITION BY branch_code, codigo_aluno ORDER BY feeds DESC, phone)"
        ),
    ),
    "student_statement": _holds_per_group(
        "branch_code, codigo_aluno",
        "max(line_no) = count(DISTINCT line_no)"
        " AND abs(arg_max(paid_so_far + open_so_far, line_no) - sum(amount)) <= 1e-9 * sum(abs(amount))",
    ),
    "students_at_risk": _key("Unidade, CodigoAluno"),
    "teacher_workload": _no_row_matches("worked_minutes > booked_minutes"),
    "top_debtors": _all_of(
        _holds_per_group(
            "branch_code",
            "max(place) = count(*) AND count(*) <= 20 AND sum(branch_share) <= 1 + 1e-9",
        ),
        _no_row_matches(
            "owed <= 0 OR owed > lag(owed) OVER (PARTITION BY branch_code ORDER BY place)"
        ),
    ),
    "uncounted_receivables": _all_of(
        _key("row_id"),
        _no_row_matches("(reason = 'no_student') <> (codigo_aluno IS NULL)"),
    ),
    "withdrawal_last_activity": _all_of(
        _sum_equals_row_count(
            "1",
            f"enrollments WHERE codigo_aluno IS NOT NULL AND {_read('date', 'data_baixa')} IS NOT NULL",
        ),
        _no_row_matches(
            "silent_days < 0 OR last_payment > data_baixa OR (last_payment IS NULL) <> (last_amount IS NULL)"
        ),
    ),
    "withdrawal_survival": _no_row_matches(
        "survival > lag(survival) OVER (PARTITION BY curso ORDER BY days)"
    ),
}
