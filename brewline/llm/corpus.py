"""Corpus table schemas and helpers shared by the document operators."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    make_valid_utf8,
    min_by,
    struct,
    to_json,
    xxhash64,
)

from brewline.session import materialize

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality bigint, toxic bigint",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text`` as non-null, valid UTF-8 that Python can always decode."""
    return documents.select(
        "doc_id", make_valid_utf8(null_to_empty("text")).alias("text")
    )


def select_id_and_bytes(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and the UTF-8 bytes of ``text``."""
    return documents.select(
        "doc_id", null_to_empty("text").cast("binary").alias("text")
    )


def with_row_ids(documents: DataFrame) -> DataFrame:
    """Select ``text`` with a composite ``doc_id`` that disambiguates null or duplicate ids by text.

    The composite ids preserve the original sort order, with nulls last.
    """
    return documents.select(_row_id().alias("doc_id"), "text")


def drop_by_row_id(documents: DataFrame, rows_to_drop: DataFrame) -> DataFrame:
    """Drop the documents whose id from ``with_row_ids`` matches a ``doc_id`` in ``rows_to_drop``.

    The ids are materialized first so that Spark can broadcast a small set and not shuffle the texts.
    """
    ids = materialize(rows_to_drop.select("doc_id"))
    return _key_by_row_id(documents).join(ids, "doc_id", "left_anti").select("row.*")


def deduplicate_rows(documents: DataFrame, row_ids: DataFrame) -> DataFrame:
    """Deduplicate ``documents`` by id and text, using the other columns as a tiebreaker.

    ``row_ids`` holds their ``doc_id`` from ``with_row_ids``, so finding duplicates reads no text.
    """
    counts = row_ids.groupBy("doc_id").count()
    duplicate_ids = materialize(counts.filter(col("count") > 1).select("doc_id"))
    if duplicate_ids.isEmpty():
        return documents
    rows = _key_by_row_id(documents)
    duplicate_rows = rows.join(duplicate_ids, "doc_id", "left_semi")
    deduplicated = duplicate_rows.groupBy("doc_id").agg(min_by("row", to_json("row")))
    return (
        rows.join(duplicate_ids, "doc_id", "left_anti")
        .union(deduplicated)
        .select("row.*")
    )


def _key_by_row_id(documents: DataFrame) -> DataFrame:
    return documents.select(_row_id().alias("doc_id"), struct("*").alias("row"))


def _row_id() -> Column:
    return struct(
        isnull("doc_id").alias("missing"), "doc_id", xxhash64("text").alias("hash")
    )
