"""Builders for small test inputs."""

import json
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from brewline.schemas import PRODUCT_FIELDS, PRODUCT_SCHEMA, RECORD_SCHEMA
from brewline.session import build_session
from brewline.sources.dataset import SCHEMAS

START = datetime(2024, 1, 1, 10, tzinfo=timezone.utc)
HEADER = ",".join(PRODUCT_FIELDS)

_DEFAULT_PRODUCT = dict(
    zip(
        PRODUCT_FIELDS,
        ["Latte", "tall", 1, 0, 350, 150, 5.0, 3.0, 0.5, 20, 110, 15.0, 1.0, 14.0, 75],
    )
)
_FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def local_session() -> SparkSession:
    """Create a local session with a non-UTC time zone to expose jobs that depend on it."""
    spark = build_session(
        "tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": _FAST_STARTUP_JVM_OPTIONS,
        },
    )
    spark.sparkContext.setLogLevel("OFF")
    return spark


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_values = {name: spark.conf.get(name, None) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def make_product(product_id: int, **overrides: object) -> dict:
    """Build a product row from valid defaults and the given overrides."""
    return {"id": product_id} | _DEFAULT_PRODUCT | overrides


def line(**overrides: object) -> str:
    """Build a CSV line from valid defaults and the given overrides, without quoting or escaping."""
    return ",".join(str(value) for value in (_DEFAULT_PRODUCT | overrides).values())


def drink(**overrides: object) -> str:
    """Build a JSON drink payload from valid defaults and the given overrides."""
    return json.dumps(dict(list(_DEFAULT_PRODUCT.items())[:6]) | overrides)


def record(
    offset: int,
    key: str | None,
    payload: str | None,
    seconds: float = 0,
    topic: str = "test",
) -> dict:
    """Build a record with an event time ``seconds`` after ``START``."""
    event_time = START + timedelta(seconds=seconds)
    return dict(
        rec_offset=offset,
        topic=topic,
        rec_key=key,
        payload=payload,
        rec_time=event_time,
    )


def make_arrow_table(rows: Iterable[Mapping | tuple], schema: str) -> pa.Table:
    fields = [column.split() for column in schema.split(", ")]
    names = [name for name, _ in fields]
    row_dicts = [
        row if isinstance(row, Mapping) else dict(zip(names, row)) for row in rows
    ]
    return pa.Table.from_pylist(
        row_dicts, pa.schema((name, _ARROW_TYPES[dtype]) for name, dtype in fields)
    )


def make_df(
    spark: SparkSession, rows: Iterable[Mapping | tuple], schema: str
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema))


def records(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return make_df(spark, rows, RECORD_SCHEMA)


def products(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return make_df(spark, rows, PRODUCT_SCHEMA)


def write_delivery(folder: Path, files: Mapping[str, Iterable[str]]) -> str:
    """Write CSV files, each with a header row."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, lines in files.items():
        (folder / name).write_text("\n".join([HEADER, *lines]) + "\n", encoding="utf-8")
    return str(folder)


def write_data_folder(folder: Path, tables: Mapping[str, Iterable[Mapping]]) -> str:
    """Write all dataset tables as Parquet. Tables not in ``tables`` are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def read_stored_rows(data_dir: str, *names: str) -> list[dict]:
    """Read the rows of the named Parquet tables as dicts."""
    return [
        row
        for name in names
        for row in pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    ]
