"""Generators for small tables of edge-case values. All values, including the corrupt ones, are synthetic."""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from callsieve.schema import RAW_SCHEMA, RECORD_FIELDS

_BLANKS = [None, "", "  "]
_EDGE_CASE_VALUES = {
    "call_id": ["__NULL__", "0", "k1", 'K"1\\', "K,1\t", "Kñ😀", "K\n1"],
    "customer_id": ["__NULL__", "NULL", "a1", "A1\t", " A1", 'A"2', "￮", "😀"],
    "call_start": [
        "1969-12-31T23:59:59",
        "2043-01-01T00:00:00",
        "2024-02-30T10:00:00",
        "2024-03-10 02:30:00",
    ],
    "call_end": [
        "1970-01-01T00:00:00",
        "2043-01-01T00:00:01",
        "2024-03-10T24:00:00",
        "2024-03-10T02:30:00Z",
    ],
    "duration_seconds": [
        "-5",
        "-0.4",
        "12.9",
        ".",
        "+7",
        "007\t",
        "1e3",
        "abc",
        "4294967295",
        "18446744073709551615",
    ],
    "call_type": ["voice", " Voice ", "gruß", "__null__", "SMS\t"],
    "origin_country": ["de", "NA", "__NULL__"],
    "destination_country": ["fr ", "XA", "__null__"],
    "cost_usd": [
        "NaN",
        "inf",
        "-Infinity",
        "-0.0",
        "0",
        "3e-7",
        "25000000",
        "1.005",
        "-2.5",
        "0.05d",
        "1,5",
        "$1",
    ],
    "ingestion_date": ["2024-3-1", "2024-02-30", "1999-12-31", "2024-04-30"],
}


def _random_call(rng: random.Random) -> dict:
    # Start times cluster around the hour skipped by daylight saving time in the test time zone.
    offset = timedelta(
        days=rng.choice([-10, -8, -1, 0, 0, 0, 6]), minutes=rng.randrange(-200, 200, 10)
    )
    start = datetime(2024, 3, 10, 2) + offset
    duration_seconds = rng.choice([0, 59, 600, 1_200, 90_000, rng.randrange(900)])
    row = {
        "call_id": f"K{rng.randrange(600)}",
        "customer_id": rng.choice(["A1", "A1", f"A{rng.randrange(40)}"]),
        "call_start": start.isoformat(),
        "call_end": (start + timedelta(seconds=duration_seconds)).isoformat(),
        "duration_seconds": str(duration_seconds + rng.choice([0, 0, 0, 1, 2])),
        "call_type": rng.choice(["VOICE", "VOICE", "SMS", "DATA"]),
        "origin_country": rng.choice(["DE", "FR"]),
        "destination_country": rng.choice(["DE", "FR", "PL"]),
        "cost_usd": f"{rng.lognormvariate(-1, 1.5):.3f}",
        "ingestion_date": (start + timedelta(days=rng.randrange(3))).date().isoformat(),
    }
    for field in RECORD_FIELDS:
        if rng.random() < 0.12:
            row[field] = rng.choice(_BLANKS + _EDGE_CASE_VALUES[field])
    return row


def make_edge_case_rows(num_rows: int, seed: int) -> list[dict]:
    """Generate raw rows with exact and reformatted duplicates, redeliveries and corrections. All seeds share some calls."""
    rng = random.Random(seed)
    shared_rng = random.Random(0)
    calls = [dict.fromkeys(RECORD_FIELDS)] + [
        _random_call(shared_rng) for _ in range(100)
    ]
    rows = []
    for _ in range(num_rows):
        row = dict(rng.choice(calls)) if rng.random() < 0.4 else _random_call(rng)
        calls.append(dict(row))
        mutation = rng.randrange(12)
        if mutation == 0:
            row = {field: f" {value}" if value else "" for field, value in row.items()}
        elif mutation == 1:
            row["customer_id"] = row["customer_id"] or "__NULL__"
        elif mutation == 2:
            row["ingestion_date"] = "2024-03-20"
        elif mutation == 3:
            row["cost_usd"] = rng.choice(["0.0", "-0.0", "9.99"])
        rows.append(
            row
            | {"source_file": f"{rng.choice('aZé')}{rng.randrange(6) + 3 * seed}.csv"}
        )
    return rows


def write_table(
    path: Path, rows: list[dict], columns: list[str] = RAW_SCHEMA.names
) -> None:
    pq.write_table(
        pa.Table.from_pylist(
            rows, pa.schema([(name, pa.string()) for name in columns])
        ),
        path,
    )


def write_tables(
    data_dir: Path, historical_rows: list[dict], new_rows: list[dict]
) -> Path:
    """Write the test tables to ``data_dir``, deriving the reviewed and unrated feeds from ``new_rows``."""
    statuses = ["OK", " ok", "Review ", "PENDING", None]
    reviewed_rows = [
        row | {"record_status": statuses[index % 5]}
        for index, row in enumerate(new_rows)
    ]
    unrated_columns = [
        "cell_id",
        *(name for name in reversed(RAW_SCHEMA.names) if name != "cost_usd"),
    ]
    write_table(data_dir / "raw_calls.parquet", historical_rows)
    write_table(data_dir / "new_calls.parquet", new_rows)
    write_table(
        data_dir / "reviewed_calls.parquet",
        reviewed_rows,
        [*RAW_SCHEMA.names, "record_status"],
    )
    write_table(data_dir / "unrated_calls.parquet", new_rows, unrated_columns)
    amounts = pa.array(
        [[1.5, None, math.nan, -math.inf, n / 7][n % 5] for n in range(len(new_rows))],
        pa.float64(),
    )
    measures = ("l_quantity", "l_extendedprice", "l_discount", "l_tax")
    pq.write_table(
        pa.table(dict.fromkeys(measures, amounts)), data_dir / "lineitem.parquet"
    )
    return data_dir
