"""Small edge-case tables. All names, numbers and malformed lines are synthetic test data."""

from __future__ import annotations

import csv
import io
import math
import random
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from riskframe import credit
from riskframe.sources.tables import InputTable
from tests.comparison import TABLES

EDGE_CASE_STRINGS = [
    "",
    "NA",
    "NaN",
    "null",
    " padded ",
    "a,b",
    'say "hi"',
    '"',
    '""',
    "back\\slash",
    "ends in \\",
    '\\"',
    "two\nlines",
    "dos\r\nlines",
    "bare\rreturn",
    "#hash",
    "tab\tbed",
    "e\u0301",
    "\u00e9",
    "\uff5e",
    "\U0001f600",
]

_DURATIONS = [
    "3Yearsand4Months",
    "about 1 Years and 2 Months ago (was 9 Years and 9 Months)",
    "7\u00a0Years\u2003and\t0\nMonths",
    "1 Year and 2 Months",
    "5 years and 2 months",
    "\u0663 Years and \u0664 Months",
    "",
    None,
]
_START_TIME = datetime(2026, 3, 1)
_GRADES = ("Good", "Standard", "Poor")


def _generate_statement(rng: random.Random, record_id: int) -> dict:
    def random_category(*common_values: str) -> str | None:
        return rng.choice([*common_values * 4, None, "", "__", "\uff5e", "\U0001f600"])

    row = {
        "id": record_id,
        "customer_id": rng.choice(
            ["pooled", f"c{rng.randrange(30)}", rng.choice([None, "", "C1"])]
        ),
        "month": rng.choice(["2026-02", "2026-03", None]),
        "name": rng.choice([*EDGE_CASE_STRINGS, None]),
        "ssn": f"made-up-{record_id}",
        "occupation": random_category("Cook", "Welder", "_______"),
        "annual_income": round(rng.lognormvariate(10, 1), 2),
        "monthly_inhand_salary": 3000 + rng.randrange(40) / 64,
        "num_of_loan": rng.choice([0, 1, 2, 3, -5, 700, None]),
        "type_of_loan": rng.choice([None, "Car, Home", 'Plan "A", ' * 900]),
        "delay_from_due_date": rng.choice([*range(-3, 40), None]),
        "num_of_delayed_payment": float(rng.randrange(20)),
        "num_credit_inquiries": float(rng.randrange(-1, 6)),
        "credit_mix": random_category("Good", "Bad", "_"),
        "outstanding_debt": round(rng.uniform(-50, 4000), 2),
        "credit_utilization_ratio": rng.gauss(30, 5),
        "credit_history_age": rng.choice(
            [f"{rng.randrange(30)} Years and {rng.randrange(12)} Months"] * 16
            + _DURATIONS
        ),
        "payment_of_min_amount": random_category("Yes", "No", "NM"),
        "total_emi_per_month": round(rng.expovariate(0.01), 2),
        "payment_behaviour": random_category("steady", "unknown", "!@9#%8"),
    }
    for name, value in row.items():
        if isinstance(value, float) and rng.random() < 0.12:
            row[name] = rng.choice([None, None, math.nan, math.inf, -math.inf, 0.0])
    if rng.random() < 0.02:
        row |= dict.fromkeys(credit.NUMERIC_COLUMNS)
    return row


def _assign_grade(rng: random.Random, row: dict) -> str | None:
    noisy_delay = (row["delay_from_due_date"] or 0) + rng.gauss(0, 3)
    return (
        None if rng.random() < 0.05 else _GRADES[(noisy_delay > 6) + (noisy_delay > 26)]
    )


def _generate_records(rng: random.Random) -> list[dict]:
    """Generate 240 records: a third duplicate one statement, and two form a rare class."""
    ids = rng.sample(range(-50, 1000), 240)
    template = _generate_statement(rng, 0) | {
        "monthly_inhand_salary": None,
        "delay_from_due_date": 25,
    }
    rows = [_generate_statement(rng, i) for i in ids[:160]] + [
        template | {"id": i} for i in ids[160:]
    ]
    rows = [row | {"target": _assign_grade(rng, row)} for row in rows]
    rows[0]["target"] = rows[1]["target"] = "poor"
    rng.shuffle(rows)
    return rows


def _generate_timestamp(rng: random.Random) -> datetime | None:
    offset = timedelta(
        days=rng.choice([0, 1, 30, 31]), microseconds=rng.choice([-1, 0, 1])
    )
    return None if rng.random() < 0.1 else _START_TIME + offset


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    with_duplicates = rows + rng.choices(rows, k=len(rows) // 4)
    rng.shuffle(with_duplicates)
    return with_duplicates


def _format_csv_line(values: Sequence) -> str:
    csv.writer(buffer := io.StringIO(), lineterminator="").writerow(values)
    return buffer.getvalue()


def _generate_csv_lines(rng: random.Random, records: list[dict]) -> list[dict]:
    columns = credit.RECORD_SCHEMA.names
    single_line_rows = [
        row for row in records if not set(row["name"] or "") & {"\n", "\r"}
    ]
    valid_lines = [
        _format_csv_line(row.values()).replace("nan", "NaN")
        for row in single_line_rows[:60]
    ]

    def build_line(**fields: str) -> str:
        return ",".join((dict.fromkeys(columns, "1") | fields).values())

    # Deliberately malformed or edge-case lines.
    amounts = [
        " 1",
        "1.",
        ".5",
        "+1e3",
        "1e",
        "1e999",
        "-inf",
        "+inf",
        "nan",
        "1d",
        "\u0661",
    ]
    integers = [
        "+7",
        "007",
        "1.0",
        str(2**63 - 1),
        str(2**63),
        str(-(2**63)),
        '"5"',
        '"NA"',
        "",
    ]
    quoting_cases = ['"open', 'in"side', '"a"b', '"a" ', '""""', '"a,""b"""']
    edge_cases = [
        *(build_line(annual_income=text) for text in [*amounts, "0x1"]),
        *(
            build_line(id=text, outstanding_debt=debt)
            for text in integers
            for debt in ("2", "x")
        ),
        *(build_line(name=text) for text in quoting_cases),
        *["", " ", ",".join(columns), build_line() + ",", build_line()[:-2], "," * 20],
    ]
    lines = [("sound.csv", text) for text in valid_lines] + [
        ("whole.csv", build_line())
    ] * 2
    lines += [(rng.choice(["a.csv", "b.csv"]), text) for text in edge_cases] + [
        ("blank.csv", "")
    ]
    return [
        {"line_id": n, "file_name": f, "line_text": text}
        for n, (f, text) in enumerate(lines)
    ]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for all five input tables, keyed by table name."""
    rng = random.Random(seed)
    records = _generate_records(rng)
    record_ids = [row["id"] for row in records]

    def random_id() -> int:
        return rng.choice(
            [record_ids[0], rng.choice(record_ids), rng.randrange(2000, 2040)]
        )

    feed = [
        {
            "delivery_id": n,
            "reported_at": _generate_timestamp(rng),
            "received_at": _START_TIME,
        }
        | _generate_statement(rng, random_id())
        | ({"occupation": "Unseen", "credit_mix": "Unseen"} if n % 10 == 0 else {})
        for n in range(120)
    ]
    labels = [
        {
            "label_id": n,
            "id": random_id(),
            "credit_grade": rng.choice([*_GRADES, None]),
            "labeled_at": _generate_timestamp(rng),
        }
        for n in range(150)
    ]
    predictions = [
        {
            "prediction_id": n,
            "id": random_id(),
            "model_name": model,
            "fold": rng.choice([0, 1, 2, None]),
            "prediction": rng.choice([*_GRADES * 3, "poor", "", None]),
            "probability": rng.choice([probability] * 12 + [None, math.nan, -0.1, 1.5]),
        }
        for n in range(400)
        for model, probability in rng.choices(
            [
                ("fine", rng.random()),
                ("coarse", rng.choice([0.0, 0.5, 1.0])),
                ("crowded", 0.5 + rng.random() / 1e5),
                ("constant", 0.25),
                ("silent", None),
            ]
        )
    ]
    return {
        "credit_records": records,
        "credit_feed": _add_duplicates(rng, feed),
        "label_feed": _add_duplicates(rng, labels),
        "credit_csv_lines": _generate_csv_lines(rng, records),
        "outside_predictions": predictions,
    }


def write_rows(path: Path, source: InputTable, rows: Sequence[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(source.schema)), path
    )


def write_tables(data_dir: Path, tables: Mapping[str, Sequence[dict]]) -> str:
    """Write all input tables to a data directory. Omitted tables are written empty."""
    for source in TABLES:
        write_rows(
            Path(source.path(str(data_dir))), source, tables.get(source.name, [])
        )
    return str(data_dir)
