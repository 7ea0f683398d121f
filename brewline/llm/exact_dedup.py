"""Sort-based exact deduplication.

The normalised texts are range-partitioned using bounds from a fixed-size sample. Spark's external
sort makes equal texts adjacent within each partition, and each text is compared in full with the
previous one. Equality is never decided by a hash.

A range bound consists of a text prefix, a content hash that separates texts with the same prefix,
and a hash of the id. This keeps bounds small regardless of text length, and splits a very large
duplicate group into several runs in adjacent partitions. Only the first text of each such run is
compared again.
"""

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc_nulls_last,
    first,
    lag,
    last,
    lit,
    lower,
    regexp_replace,
    row_number,
    sha2,
    struct,
    substring,
    trim,
    when,
    xxhash64,
)

from brewline.llm.corpus import null_to_empty
from brewline.operators.keyed import join_lookup
from brewline.operators.ordered import find_range_index, sample_range_bounds
from brewline.session import materialize, shuffle_partitions

KeepPolicy = Literal["smallest", "largest"]
Normaliser = Callable[[Column], Column]

_SPLITTER_BYTES = 32
_ID_ORDERS = {"smallest": asc_nulls_last, "largest": desc_nulls_last}


def unchanged(text: Column) -> Column:
    return text


def folded(text: Column) -> Column:
    """Lowercase the text, collapse whitespace to single spaces and trim it."""
    return trim(regexp_replace(lower(text), r"(?U)\s+", " "))


def find_exact_duplicates(
    documents: DataFrame,
    keep: KeepPolicy = "smallest",
    normalise: Normaliser = unchanged,
) -> DataFrame:
    """Group the documents whose normalised texts are identical.

    Returns ``doc_id``, the ``keep_id`` of the group's retained row, ``group_size``, ``kept`` and
    the ``text_sha256`` of the normalised text. Exactly one row per group is kept, even if its id is
    duplicated. A null id is kept only if the group has no non-null id. Null texts are treated as
    empty, long texts are compared in full, other columns are ignored, and empty input returns no
    rows.
    """
    digest = sha2("content", 256).alias("text_sha256")
    sorted_rows = _sort_and_mark_runs(documents, keep, normalise).select(
        "doc_id", "range", "place", "first", "at_splitter", _boundary_content(), digest
    )
    running_window = (
        Window.partitionBy("range")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    run_start = last(when(col("first"), struct("place", "doc_id")), ignorenulls=True)
    runs = materialize(
        sorted_rows.withColumn("head", run_start.over(running_window))
        .withColumns({"run": col("head.place"), "keep_id": col("head.doc_id")})
        .withColumn("group_size", count("*").over(Window.partitionBy("range", "run")))
        .drop("head", "place")
    )

    boundary_rows = runs.filter("at_splitter")
    content_window = _duplicate_runs_window(keep)
    unbounded_window = content_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    merged_runs = boundary_rows.filter("first").select(
        "range",
        "run",
        first("doc_id").over(unbounded_window).alias("keep_id"),
        F.sum("group_size").over(unbounded_window).alias("group_size"),
        (row_number().over(content_window) == 1).alias("leads"),
    )
    merged_rows = join_lookup(
        boundary_rows.drop("keep_id", "group_size"), merged_runs, ["range", "run"]
    )
    interior_rows = runs.filter(~col("at_splitter")).withColumn("leads", lit(True))
    is_kept = (col("first") & col("leads")).alias("kept")
    return interior_rows.unionByName(merged_rows).select(
        "doc_id", "keep_id", "group_size", is_kept, "text_sha256"
    )


def drop_exact_duplicates(
    documents: DataFrame,
    keep: KeepPolicy = "smallest",
    normalise: Normaliser = unchanged,
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, sorting full rows to avoid a join."""
    text = when(col("verbatim"), col("content").cast("string")).otherwise(
        col("row.text")
    )
    row = col("row").withField("text", text).alias("row")
    run_starts = materialize(
        _sort_and_mark_runs(documents, keep, normalise)
        .filter("first")
        .select("doc_id", "range", "at_splitter", _boundary_content(), row)
    )
    ranked = run_starts.filter("at_splitter").select(
        "row", row_number().over(_duplicate_runs_window(keep)).alias("rank")
    )
    interior_rows = run_starts.filter(~col("at_splitter")).select("row")
    return interior_rows.union(ranked.filter(col("rank") == 1).select("row")).select(
        "row.*"
    )


def _sort_and_mark_runs(
    documents: DataFrame, keep: KeepPolicy, normalise: Normaliser
) -> DataFrame:
    """Add each row's partition (``range``), sort position (``place``) and run-start flag (``first``)."""
    content = null_to_empty(normalise(null_to_empty("text"))).cast("binary")
    is_unchanged = col("text").cast("binary").eqNullSafe(content)
    rows = documents.select(
        "doc_id",
        content.alias("content"),
        is_unchanged.alias("verbatim"),
        # Null out text that normalisation leaves unchanged to avoid shuffling it twice.
        struct("*").withField("text", when(~is_unchanged, col("text"))).alias("row"),
    )

    partition_key = [
        F.hex(substring("content", 1, _SPLITTER_BYTES)).alias("beginning"),
        xxhash64("content").alias("content_hash"),
        xxhash64("doc_id").alias("id_hash"),
    ]
    keys = rows.select(*partition_key)
    range_bounds = sample_range_bounds(keys, shuffle_partitions(documents.sparkSession))
    partitioned = rows.withColumns(
        {
            "range": find_range_index(
                range_bounds, keys.schema, struct(*partition_key)
            ),
            "at_splitter": xxhash64("content").isin(
                [bound.content_hash for bound in range_bounds]
            ),
        }
    ).repartitionById(len(range_bounds) + 1, "range")

    window_spec = Window.partitionBy("range").orderBy(
        "content", _ID_ORDERS[keep]("doc_id")
    )
    return partitioned.withColumns(
        {
            "place": row_number().over(window_spec),
            "first": ~lag("content").over(window_spec).eqNullSafe(col("content")),
        }
    )


def _boundary_content() -> Column:
    return when(col("first") & col("at_splitter"), col("content")).alias("content")


def _duplicate_runs_window(keep: KeepPolicy) -> WindowSpec:
    """Return a window over the first rows of runs. Each text has at most one such row per range."""
    return Window.partitionBy("content").orderBy(_ID_ORDERS[keep]("doc_id"), "range")
