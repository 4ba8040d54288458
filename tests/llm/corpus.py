"""Small test corpora. All texts, addresses and chat turns in these tests are synthetic."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from mulescope.plans.literals import parse_arrow_schema

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Syllables for three synthetic languages. All three share the word "no".
SYLLABLES = {
    "de": ("sch", "ung", "ein", "ver", "ü", "keit", "ach"),
    "en": ("th", "ing", "wh", "ed", "ly", "ow", "sh"),
    "fr": ("eau", "é", "que", "oi", "ment", "ç", "aux"),
}

# Column names that the operators use internally, for testing name collisions.
CLASHING_COLUMNS = (
    "accepted bucket class_id content copies count host id ids key label length lists message "
    "offset part piece quality rank rate row salt score set_id size start tokens word"
).split()


def prose(words: int, seed: int, lang: str = "en") -> str:
    rng = random.Random(f"{lang}{seed}")
    tokens = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words)
    ]
    return " ".join(
        word + rng.choice(["", "", "", "", "", ",", ".", " no"]) for word in tokens
    )


def junk(words: int, seed: int) -> str:
    tokens = prose(words, seed).split()
    return [" | ".join(tokens), "$$$ ".join(tokens), " ".join(tokens[:1] * words)][
        seed % 3
    ]


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    arrow_schema = parse_arrow_schema(schema)
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def make_texts_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return with_clashing_columns(table(spark, "doc_id long, text string", rows))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    extra_cols = [
        f"'mine' AS `{name}`" for name in CLASHING_COLUMNS if name not in df.columns
    ]
    return df.selectExpr("*", *extra_cols)
