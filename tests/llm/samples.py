"""Synthetic documents and helpers for reading and writing corpus tables."""

import random
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from brewline.llm.corpus import SCHEMAS
from tests.builders import make_arrow_table, make_df
from tests.comparison import rows_of

# Column names the operators use internally, which could collide with input columns.
CONFLICTING_COLUMN_NAMES = (
    "row content range place first key bucket entry start score fingerprint seed tokens pool draw "
    "host paths path payload digest up length position kept"
).split()


def prose(words: int, seed: object) -> str:
    """Generate random pseudo-words. Texts with different seeds share no long n-grams."""
    rng = random.Random(repr(seed))
    syllables = "an ber cho da el fi gru ho in ka lo mé nu or pa ri su te ül vo".split()
    word_syllables = (rng.choices(syllables, k=rng.randint(1, 4)) for _ in range(words))
    return " ".join(map("".join, word_syllables))


# Nulls, empty and blank text, a duplicate row, a duplicate ID, non-Latin scripts and a long text.
EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "twice the same row"),
    (4, "twice the same row"),
    (5, prose(30, "one id")),
    (5, prose(30, "two texts")),
    (None, prose(30, "no id")),
    (-7, "Ünïcödé 🙂 漢字\x00 ΣΊΣΥΦΟΣ é x  <|endoftext|> ▁it's"),
    (2**63 - 1, prose(150_000, "long")),
    (9, "x" * 3_000),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, rows, "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = [
        name for name in CONFLICTING_COLUMN_NAMES if name not in df.columns
    ]
    return df.withColumns({name: lit(name) for name in [*extra_columns, "dotted.name"]})


def stored(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return rows_of(pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns)))


def write_corpus(folder: Path, tables: Mapping[str, Iterable[tuple]]) -> str:
    """Write all corpus tables as Parquet. Tables not in ``tables`` are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def sql_rows(sql: str, data_dir: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).fetchall()


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
