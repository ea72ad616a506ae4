"""Schemas of the input tables. Each feed's columns are listed in payload order."""

from pyspark.sql.types import (
    DataType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

FEED_COLUMNS = {
    "payment_ledger": (
        "codigo_cobranca nome documento valor_rs imputado_rs saldo_rs forma_pagamento conta "
        "data_pagamento periodo data_vencimento estado valor imputado saldo"
    ).split(),
    "payment_detail": (
        "codigo_aluno matricula nome codigo_cobranca email conceito curso parcela valor "
        "forma_pagamento usuario data estado documento endereco bairro cep cidade"
    ).split(),
    "debts": (
        "codigo_aluno nome email telefones data_vencimento conceito parcela valor_divida juro "
        "total_divida tipo_divida curso turma"
    ).split(),
    "receivables": (
        "codigo_aluno nome telefones data_vencimento conceito parcela saldo juro valor tipo_divida curso turma"
    ).split(),
    "enrollments": "codigo_aluno matricula nome curso turma ciclo data_matricula estado telefone data_baixa".split(),
    "attendance": (
        "codigo_aluno nome documento telefone disciplina codigo_turma codigo_ciclo nome_turma "
        "data_aula horario_aula sala_aula professor presente"
    ).split(),
}

# Codes are unique only within a branch, so every composite key starts with the branch.
STUDENT_KEYS = ["branch_code", "codigo_aluno"]
STUDENT_CLASS_KEYS = [*STUDENT_KEYS, "nome_turma"]
PAYMENT_KEYS = ["branch_code", "codigo_cobranca"]
ENROLLMENT_KEYS = ["branch_code", "matricula"]
INSTALLMENT_KEYS = [*STUDENT_KEYS, "curso", "parcela", "data_vencimento"]
FETCH_KEYS = ["feed", "branch_code", "run_date"]

# Student key columns as named in the published reports.
REPORT_STUDENT_KEYS = ["Unidade", "CodigoAluno"]
REPORT_STUDENT_CLASS_KEYS = [*REPORT_STUDENT_KEYS, "NomeTurma"]


def _build_schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def _build_feed_schema(feed: str, **metadata_types: DataType) -> StructType:
    return _build_schema(
        row_id=LongType(),
        branch_code=LongType(),
        **metadata_types,
        **dict.fromkeys(FEED_COLUMNS[feed], StringType())
    )


TABLE_SCHEMAS = {
    **{feed: _build_feed_schema(feed) for feed in FEED_COLUMNS},
    "ledger_refetches": _build_feed_schema(
        "payment_ledger", fetched_at=TimestampNTZType()
    ),
    "debt_snapshots": _build_feed_schema("debts", run_date=DateType()),
    "enrollment_snapshots": _build_feed_schema("enrollments", run_date=DateType()),
    "branches": _build_schema(branch_code=LongType(), unidade=StringType()),
    "report_pages": _build_schema(
        page_id=LongType(),
        feed=StringType(),
        branch_code=LongType(),
        run_date=DateType(),
        fetched_at=TimestampNTZType(),
        body=StringType(),
    ),
}


def is_date_column(cell: str) -> bool:
    """Return whether the column name denotes a date column."""
    return cell == "data" or cell.startswith("data_")


def report_name(cell: str) -> str:
    """Convert a feed column name to its report column name, e.g. `data_vencimento` to `DataVencimento`."""
    return "CEP" if cell == "cep" else cell.title().replace("_", "")
