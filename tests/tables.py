"""Builders for small test tables. All accounts, transfers and malformed lines are synthetic."""

import csv
import io
import math
import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from mulescope import schemas

TABLE_SCHEMAS = {
    schemas.LEDGER_TABLE: schemas.LEDGER,
    schemas.ALERT_TABLE: schemas.ALERTS,
    schemas.PREDICT_TABLE: schemas.PREDICT,
    schemas.DELIVERY_TABLE: schemas.DELIVERED_LINES,
    schemas.LABELLED_TABLE: schemas.LABELLED,
    schemas.RANKING_TABLE: schemas.RANKING,
}
HEADER = ",".join(schemas.LEDGER)
PREDICTIVE_FEATURE = "night_txn_ratio"

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
}


def make_transfer(sender, receiver, amount=10.0, day=1, time="12:00:00") -> tuple:
    return (sender, "01", receiver, "01", amount, day, time, "01")


def make_arrow_table(columns: dict[str, str], rows: Iterable[Sequence]) -> pa.Table:
    schema = pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in columns.items()})
    return pa.Table.from_pylist(
        [dict(zip(columns, row, strict=True)) for row in rows], schema
    )


def make_df(
    spark: SparkSession, columns: dict[str, str], rows: Iterable[Sequence]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(columns, rows))


def write_tables(directory: Path, **tables: list) -> str:
    """Write every input table to ``directory`` as Parquet. Omitted tables are written empty."""
    directory.mkdir(parents=True, exist_ok=True)
    for name, columns in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(columns, tables.get(name, [])),
            directory / f"{name}.parquet",
        )
    return str(directory)


def format_csv_line(fields: Iterable, quoting: int = csv.QUOTE_MINIMAL) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
    return buffer.getvalue()


def write_csv_file(path: Path, header: Iterable[str], rows: Iterable[Sequence]) -> None:
    """Write a CSV file, quoting strings but not nulls to distinguish empty and missing IDs."""
    lines = [
        format_csv_line(row, csv.QUOTE_STRINGS) for row in rows if tuple(row) != (None,)
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join([",".join(header), *lines, ""]))


def read_csv_folder(directory: Path) -> list[dict[str, str]]:
    return [
        row
        for part_file in sorted(directory.glob("*.csv"))
        for row in csv.DictReader(io.StringIO(part_file.read_text()))
    ]


def make_file_lines(file_name: str, *lines: str) -> list[tuple]:
    return [
        (file_name, line_number, line)
        for line_number, line in enumerate(lines, start=1)
    ]


def make_labelled_rows(num_rows: int, num_positives: int, seed: int = 0) -> list[tuple]:
    """Generate noise features with ties and missing values, plus one that is higher for positives."""
    rng = random.Random(seed)
    rows = []
    for i in range(num_rows):
        label = int(i < num_positives)
        noise = (0.0, -0.0, None, math.nan, 0.25, 0.5, 1.0)
        features = {
            name: rng.choice(noise) if rng.random() < 0.5 else rng.random()
            for name in schemas.DIRECTIONAL_FEATURES
        }
        features |= {
            "first_date": 7.0,
            PREDICTIVE_FEATURE: 0.55 * rng.random() + 0.45 * label,
        }
        rows.append((f"account-{i:06d}", label, *features.values()))
    return rows


def make_edge_case_tables() -> dict[str, list]:
    """Build tables with nulls, duplicates, extreme days, unusual IDs and a hot key (1/3 of rows)."""
    rng = random.Random(1)
    edge_case_ids = [
        "A0",
        " a0",
        "a0 ",
        "",
        "x,y",
        'q"q',
        "back\\",
        "帳戶",
        "\U0001f3e6",
        "Ａ",
        "null",
    ]
    accounts = [f"a{i}" for i in range(25)] + edge_case_ids
    invalid_times = [None, "", "24:00:00", "18:30", "1:60:00", " 1:02:03", "１:02:03"]

    def maybe_replace(value, *edge_cases):
        return value if rng.random() < 0.85 else rng.choice(edge_cases)

    def random_transfer() -> tuple:
        return (
            maybe_replace(rng.choice(accounts), None, "hub"),
            maybe_replace("01", "02", "2", "002", " 2", None),
            (
                "hub"
                if rng.random() < 1 / 3
                else maybe_replace(rng.choice(accounts), None)
            ),
            rng.choice(["01", "02", "2", None]),
            maybe_replace(rng.randrange(1, 10**5) / 4, None, math.nan, 0.0, -20.5, 3e7),
            maybe_replace(rng.randrange(25, 45), None, 1, 61, 120, 130),
            maybe_replace(
                f"{rng.randrange(24)}:{rng.randrange(60):02d}:0", *invalid_times
            ),
            maybe_replace(rng.choice(["03", "3", "UNK"]), None, "unk", "UNK ", ""),
        )

    ledger = [random_transfer() for _ in range(400)]
    ledger += ledger[:15] + [
        make_transfer("loner", "loner"),
        make_transfer("a1", "refunded", -1.0),
        make_transfer("refunded", "a2", 5.0),
        make_transfer("undated", "timeless", day=None),
        make_transfer("timeless", None, time="n/a"),
        make_transfer("ancient", "a3", day=-(2**31)),
        make_transfer("a3", "ancient", day=2**31 - 1),
        make_transfer("negative", "negative too", None, day=-3),
        make_transfer("a4", "midnight", day=5, time="23:59:59"),
        make_transfer("midnight", "a4", day=6, time="23:59:59"),
        make_transfer("a4", "midnight", day=5, time="23:59:58"),
    ]
    alerts = [
        ("a1", 40),
        ("a2", 30),
        ("a2", 44),
        ("a2", 38),
        ("a3", 2**31 - 1),
        ("a4", 35),
    ]
    alerts += [
        ("a4", None),
        (None, 5),
        ("ghost", 9),
        ("loner", 1),
        ("", 41),
        ("x,y", 39),
    ]
    alerts += [("timeless", 9), ("a7", 33), ("a8", 36), ("ancient", -(2**31))]
    predict_ids = [
        "hub",
        "a1",
        "a1",
        None,
        "a5",
        "ghost",
        "undated",
        " a0",
        "ancient",
        'q"q',
        "fresh",
    ]

    plain_lines = [format_csv_line(random_transfer()) for _ in range(40)]
    reversed_column_lines = [
        format_csv_line(["m,1", *random_transfer()[::-1]], csv.QUOTE_ALL)
        for _ in range(10)
    ]
    malformed_lines = [
        "",
        HEADER,
        "a,b",
        'a1,01,"a2,01,5,3,1:2:3,01',
        "a1,01,a2,01,5,3.5,1:2:3,01",
    ]
    lines = make_file_lines(
        "plain",
        HEADER,
        *plain_lines,
        *malformed_lines,
        format_csv_line(make_transfer("fresh", "a1")),
    )
    bom_header = ",".join(["\ufeffmemo", *reversed(schemas.LEDGER)])
    lines += make_file_lines("backwards", bom_header, *reversed_column_lines)
    lines += make_file_lines("bare", HEADER) + make_file_lines(
        "lacking", "from_acct", "a1", ""
    )

    feature_rankings = [
        ("depthwise", "net_flow", 0.0),
        ("depthwise", "last_date", 0.2),
        ("depthwise", "Net_Flow", 0.9),
        ("depthwise", PREDICTIVE_FEATURE, 0.8),
        ("depthwise", "last_date", 0.7),
        ("depthwise", "net_flow", 0.1),
        ("other", "days_span", 1.0),
        ("leaf_capped", "days_span", math.nan),
        ("leaf_capped", None, 3.0),
        ("leaf_capped", PREDICTIVE_FEATURE, 5.0),
        ("leaf_capped", "time_entropy", None),
        ("leaf_capped", "first_date", 9.0),
    ]
    return {
        schemas.LEDGER_TABLE: ledger,
        schemas.ALERT_TABLE: [(3 * i, *alert) for i, alert in enumerate(alerts)][::-1],
        schemas.PREDICT_TABLE: [(account,) for account in predict_ids],
        schemas.DELIVERY_TABLE: lines[::-1],
        schemas.LABELLED_TABLE: make_labelled_rows(203, 31),
        schemas.RANKING_TABLE: [(i, *row) for i, row in enumerate(feature_rankings)][
            ::-1
        ],
    }
