"""Generate small raw tables with dirty data and edge cases.

All names, document numbers, phone numbers and malformed responses are synthetic. Values are sampled from short
lists so that ties, duplicates and key collisions are frequent. The data is heavily skewed toward one branch, one
student and one payment code.
"""

import json
import random
from datetime import date, datetime, timedelta

from caderneta.schemas import FEED_COLUMNS, is_date_column

BRANCHES = {
    1: "Serra Brumel",
    2: 'Vale "d\'Água", Sul',
    -3: "Campo Ituvel",
    4: "Sem Dados",
}
UNLISTED_BRANCH = 99

BAD_DATES = [
    "31/02/2024",
    "2024-03-05",
    " 5/3/2024",
    "5/3/2024\n",
    "5/3/24",
    "005/3/2024",
    "٥/٣/٢٠٢٤",
    "1/1/0000",
]
BAD_NUMBERS = [
    "1.234,50",
    "1e3",
    "+5",
    ".5",
    "5.",
    " 7",
    "7\n",
    "NaN",
    "1.1234567",
    "1234567890123456",
]
AMOUNTS = [
    "100",
    "100.0",
    "100.00",
    "100",
    "0.1",
    "0.2",
    "0.3",
    "0",
    "-100",
    "250.555",
    "4900",
    "5000",
    "26000",
]
NAMES = [
    "Ana Lúz",
    "Ana Lúz",
    " ANA\t LUZ ",
    "Ana Luza",
    "Anna Luz",
    "Ana Luç",
    "Ana Lu😀",
    "Naa Luz",
    " ",
    "A",
    "B",
]
TEXTS = [
    'a,"b"\\',
    "line\nbreak",
    "cr\r\nlf",
    "lone\rcr",
    " padded ",
    "#hash",
    "NULL",
    '""',
    "ç😀",
]
PHONES = [
    "(01) 2345-6789",
    "0123456789 / 01 92345-6789",
    "(00) 00000-0000",
    "123;(02) 98765-4321,",
    "012345678901",
]
CELL_VALUES = {
    "codigo_aluno": ["1"] * 12 + [str(code) for code in range(2, 26)] + ["01", "é"],
    "codigo_cobranca": ["7"] * 20
    + [str(code) for code in range(150)]
    + ["007", "x9", "-2", "1.5"],
    "matricula": [str(code) for code in range(160)],
    "nome": NAMES + TEXTS[:4],
    "documento": ["000.000-00", "111.111-11", "11111111", "111.111-11", "n/a"],
    "email": ["none@mail.example", " NONE@mail.example ", "no address"],
    "telefone": PHONES,
    "telefones": PHONES,
    "forma_pagamento": ["Dinheiro", "dinheiro", "Boleto"],
    "estado": ["confirmado"] * 7 + ["pendente", "anulado", "Confirmado"],
    "conceito": ["Mensalidade"] * 5 + ["Juro", "Juro", "juro", "Juro "],
    "curso": ["Gastronomia"] * 4
    + [
        "CONFEITARIA-PRO",
        "confeitaria\rpro",
        "confeitaria\npro",
        "Sushi",
        "COZINHEIRO",
    ],
    "parcela": ["1", "2", "9", "10", "2.0", "x"],
    "turma": ["T1"] * 6 + ["T2"],
    "nome_turma": ["T1"] * 5 + ["t1"],
    "codigo_turma": ["9", "10", "11"],
    "usuario": ["caixa1", "Caixa1"],
    "professor": ["Chef A", "Chef B", "chef a", "Chef C"],
    "sala_aula": ["Cozinha 1"] * 6 + ["Auditório-Cozinha", "cozinha 1", "Sala 2"],
    "presente": ["Presente"] * 4
    + ["Ausente"] * 7
    + ["Justificado", "presente", "Presente com atraso", "a.`b`"],
    "horario_aula": (
        ["08:00 - 11:00"] * 4
        + [
            "08:00 - 09:00",
            "09:30 - 10:15",
            "11:00 - 12:00",
            "11:59 - 18:01",
            "12:00 - 17:00",
            "17:59 - 23:59",
        ]
        + [
            "18:00",
            "25:00",
            "8:00 - 11:00",
            " 08:00",
            "11:00 - 11:00",
            "23:00 - 01:00",
            "08:00 - 24:00",
        ]
    ),
    **dict.fromkeys(
        ["valor", "saldo", "valor_divida", "juro"], AMOUNTS * 6 + BAD_NUMBERS
    ),
}
ENROLLMENT_STATUSES = ["habilitada"] * 5 + ["HABILITADA", "inhabilitada", " habilitada"]
DAY_OFFSETS = [
    0,
    1,
    2,
    3,
    4,
    7,
    8,
    29,
    30,
    31,
    32,
    60,
    61,
    90,
    91,
    180,
    181,
    182,
    365,
    366,
    547,
    548,
]


def generate_dirty_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate rows for every raw table, keyed by table name."""
    rng = random.Random(seed)
    tables = {
        feed: _rows(rng, feed, 2500 if feed == "attendance" else 500)
        for feed in FEED_COLUMNS
    }
    month_ends = [
        date(2025, 3, 31),
        date(2025, 4, 30),
        date(2025, 5, 31),
        date(2025, 6, 30),
    ]
    for table, feed in (
        ("debt_snapshots", "debts"),
        ("enrollment_snapshots", "enrollments"),
    ):
        snapshot_rows = [
            {**row, "run_date": rng.choice(month_ends)} for row in _rows(rng, feed, 900)
        ]
        missed_runs = {
            (2, month_ends[1]),
            (-3, month_ends[3]),
            (UNLISTED_BRANCH, month_ends[0]),
        }
        tables[table] = [
            row
            for row in snapshot_rows
            if (row["branch_code"], row["run_date"]) not in missed_runs
        ]
    fetch_times = [datetime(2025, 7, day, 3) for day in range(1, 6)]
    refetches = [
        {**row, "fetched_at": rng.choice(fetch_times)}
        for row in _rows(rng, "payment_ledger", 400)
    ]
    return {
        **tables,
        "branches": [
            {"branch_code": code, "unidade": label} for code, label in BRANCHES.items()
        ],
        "ledger_refetches": _add_redeliveries(rng, refetches),
        "report_pages": _add_redeliveries(rng, _pages(rng)),
    }


def _rows(rng: random.Random, feed: str, count: int) -> list[dict]:
    rows = []
    for row_id in rng.sample(range(-count, 10**12), count):
        is_duplicate = rows and rng.random() < 0.1
        branch = rng.choice([1] * 6 + [2, 2, -3, UNLISTED_BRANCH])
        cells = (
            rng.choice(rows)
            if is_duplicate
            else {"branch_code": branch, **_generate_cells(rng, feed)}
        )
        rows.append({**cells, "row_id": row_id})
    return rows


def _generate_cells(rng: random.Random, feed: str) -> dict:
    return {column: _generate_cell(rng, feed, column) for column in FEED_COLUMNS[feed]}


def _generate_cell(rng: random.Random, feed: str, column: str) -> str | None:
    random_value = rng.random()
    if random_value < 0.07:
        return None if random_value < 0.045 else ""
    if is_date_column(column):
        if random_value < (0.5 if column == "data_baixa" else 0.13):
            return rng.choice(BAD_DATES)
        is_future = rng.random() < {"receivables": 0.6, "enrollments": 0.1}.get(feed, 0)
        day = date(2025, 6, 30) + timedelta(days=rng.choice(DAY_OFFSETS)) * (
            1 if is_future else -1
        )
        return rng.choice([f"{day:%d/%m/%Y}", f"{day.day}/{day.month}/{day.year}"])
    if column in ("documento", "email") and random_value < 0.09:
        return f"{rng.randrange(1, 45)}{'-0' if column == 'documento' else '@mail.example'}"
    if (feed, column) == ("enrollments", "estado"):
        return rng.choice(ENROLLMENT_STATUSES)
    return rng.choice(CELL_VALUES.get(column, TEXTS))


def _pages(rng: random.Random) -> list[dict]:
    pages = []
    for page_id in rng.sample(range(10**6), 260):
        feed = rng.choice(list(FEED_COLUMNS))
        rows = [
            list(_generate_cells(rng, feed).values())
            for _ in range(rng.choice([0, 1, 8, 15]))
        ]
        body = json.dumps(
            {"sEcho": 1, "aaData": rows},
            indent=rng.choice([None, 1]),
            ensure_ascii=rng.random() < 0.5,
        )
        run_date = rng.choice([date(2025, 6, 16), date(2025, 6, 23), date(2025, 6, 30)])
        minutes = rng.choice([0, 10, 29.9999999, 30, rng.uniform(-60, 60)])
        pages.append(
            {
                "page_id": page_id,
                "feed": rng.choice([feed] * 20 + ["Debts", "other/feed"]),
                "branch_code": rng.choice([1, 1, 2, -3, UNLISTED_BRANCH]),
                "run_date": run_date,
                "fetched_at": datetime.combine(run_date, datetime.min.time())
                + timedelta(minutes=minutes),
                "body": body if rng.random() < 0.7 else _corrupt_body(rng, body, rows),
            }
        )
    return pages


def _corrupt_body(rng: random.Random, body: str, rows: list) -> str | None:
    return rng.choice(
        [
            None,
            "",
            "<html>Sessão encerrada</html>",
            body[:-1],
            body + " x",
            body + body,
            f"[{body}]",
            "null",
            "7",
        ]
        + [
            "{}",
            '{"aaData": null}',
            '{"aaData": "[]"}',
            '{"aaData": {}}',
            "{'aaData': []}",
            '{"aaData": [],}',
        ]
        + [
            json.dumps({"aaData": [*rows, bad_row]})
            for bad_row in (None, [], ["a"], "text", 3, {"a": 1})
        ]
        + [json.dumps({"aaData": [row[::-1] for row in rows]})] * 3
    )


def _add_redeliveries(rng: random.Random, rows: list[dict]) -> list[dict]:
    deliveries = rows + rng.sample(rows, len(rows) // 5) + [rows[0]] * (len(rows) // 2)
    rng.shuffle(deliveries)
    return deliveries
