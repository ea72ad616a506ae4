"""Synthetic test data for two school branches, small enough to verify every report by hand."""

import json
from pathlib import Path

from caderneta.schemas import FEED_COLUMNS
from tests.support import records

BRANCHES = {1: "A", 2: "B"}

FEEDS = {
    "payment_ledger": records(
        "branch_code codigo_cobranca valor conta data_pagamento data_vencimento estado",
        (1, "1", "100.00", "Caixa", "10/01/2019", "10/01/2019", "confirmado"),
        (1, "2", "150.50", None, "5/2/2019", "", "confirmado"),
        (1, "3", "999.00", "Caixa", "01/03/2019", "31/02/2019", "anulado"),
        (1, "4", "70.00", "", "02/03/2019", "10/03/2019", "confirmado"),
        (2, "1", "40.00", "Caixa", "15/01/2019", "15/01/2019", "confirmado"),
    ),
    "payment_detail": records(
        "branch_code codigo_cobranca codigo_aluno data",
        (1, "1", "10", "09/01/2019"),
        (1, "1", "11", "08/01/2019"),
        (1, "2", "10", "04/02/2019"),
        (1, "3", "11", "01/03/2019"),
        (1, "9", "12", "01/03/2019"),
        (2, "1", "10", "14/01/2019"),
    ),
    "debts": records(
        "branch_code codigo_aluno data_vencimento conceito parcela valor_divida",
        (1, "11", "10/02/2019", "Mensalidade", "2", "200.00"),
        (1, "11", "10/03/2019", None, None, "50.00"),
        (1, "11", "30/04/2019", "Juro", "2", "5.00"),
        (2, "99", "20/03/2019", "Mensalidade", "1", None),
    ),
    "receivables": records(
        "branch_code codigo_aluno data_vencimento conceito parcela saldo",
        (1, "10", "20/03/2019", "Mensalidade", "7", "500.00"),
        (1, "10", "10/04/2019", "Mensalidade", "8", "300.00"),
        (1, "10", "10/05/2019", "Mensalidade", "9", "300.00"),
        (1, "10", "10/06/2019", "Mensalidade", "10", "250.00"),
        (1, "10", "10/07/2019", "Mensalidade", "11", "250.00"),
        (1, "10", "10/08/2019", "Juro", "12", "9.00"),
        (1, "11", "", "Mensalidade", "4", "200.00"),
    ),
    "enrollments": records(
        "branch_code codigo_aluno matricula nome curso data_matricula estado data_baixa",
        (1, "10", "m1", "Ana", "Gastronomia", "07/01/2019", "Habilitada", ""),
        (1, "10", "m2", "Ana", "CONFEITARIA-PRO", "07/01/2019", "habilitada", ""),
        (
            1,
            "11",
            "m3",
            "Bia",
            "Gastronomia",
            "07/01/2019",
            "inhabilitada",
            "04/02/2019",
        ),
        (
            1,
            "12",
            "m4",
            "Caio",
            "Gastronomia",
            "04/02/2019",
            "inhabilitada",
            "20/02/2019",
        ),
        (2, "10", "m5", "Davi", "Sushi", "07/01/2019", "habilitada", ""),
        (2, "10", "m6", "Davi S", "Sushi", "", "habilitada", ""),
    ),
    "attendance": records(
        "branch_code codigo_aluno nome_turma data_aula horario_aula sala_aula presente",
        (1, "10", "T1", "28/02/2019", "08:00", "Cozinha 1", "Presente"),
        (1, "10", "T1", "01/03/2019", "11:59", "Cozinha 1", "Presente"),
        (1, "10", "T1", "15/03/2019", "12:00", "Cozinha 1", "Ausente"),
        (1, "10", "T2", "10/01/2019", "17:30", "Cozinha 2", "Presente"),
        (1, "11", "T1", "20/03/2019", "18:00", "Cozinha 1", "Justificado"),
        (1, "12", "T1", "25/03/2019", "19:00", "cozinha 1", "Presente"),
        (2, "10", "T9", "31/03/2019", "00:30", "Sala 2", "Ausente"),
    ),
}


def build_response_body(feed: str, rows: list[dict]) -> str:
    return json.dumps(
        {"aaData": [[row.get(column) for column in FEED_COLUMNS[feed]] for row in rows]}
    )


def write_landing_page(
    landing_dir: Path,
    feed: str,
    branch_code: int,
    body: str,
    run_date: str = "2019-04-01",
) -> None:
    """Write one response to its partition in the landing directory, using the next page ID as the file name."""
    partition_dir = (
        landing_dir / f"feed={feed}/branch_code={branch_code}/run_date={run_date}"
    )
    partition_dir.mkdir(parents=True, exist_ok=True)
    (partition_dir / f"{len(list(landing_dir.rglob('*.json'))) + 1}.json").write_text(
        body
    )


def write_all_landing_pages(landing_dir: Path) -> Path:
    for feed, rows in FEEDS.items():
        for branch_code in BRANCHES:
            write_landing_page(
                landing_dir,
                feed,
                branch_code,
                build_response_body(
                    feed, [row for row in rows if row["branch_code"] == branch_code]
                ),
            )
    return landing_dir
