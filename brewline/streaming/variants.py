"""Track the latest record for each variant in Spark's state store."""

import math
import sys
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from brewline.schemas import PRODUCT_TYPES, VARIANT_FIELDS, to_ddl
from brewline.session import shuffle_partitions
from brewline.sources.folders import Folder
from brewline.streaming.runner import Run

# Pickle this module's UDFs by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LAST_RECORD_TYPES = {name: PRODUCT_TYPES[name] for name in VARIANT_FIELDS} | {
    "rec_offset": "bigint",
    "calories": "int",
}

_RECORDS_PER_BUCKET = 1_000
_BUCKET_COUNT_MARKER = "_state-buckets"


def get_or_init_bucket_count(
    spark: SparkSession, run: Run, expected_records: int | None
) -> int | None:
    """Return the state bucket count, fixed on the first start from ``expected_records``, if given.

    The count scales with the records, so buckets stay small even if each is a distinct variant.
    """
    checkpoint_dir = Folder(spark, run.checkpoint)
    if (metadata := checkpoint_dir.noted(_BUCKET_COUNT_MARKER)) is None:
        metadata = {"buckets": None}
        if expected_records:
            required_buckets = math.ceil(expected_records / _RECORDS_PER_BUCKET)
            metadata["buckets"] = max(required_buckets, shuffle_partitions(spark))
        checkpoint_dir.note(_BUCKET_COUNT_MARKER, metadata)
    return metadata["buckets"]


def last_record_changes(
    drinks_df: DataFrame, num_buckets: int | None = None
) -> DataFrame:
    """Emit each updated variant's latest record with ``sign`` 1 and retract the old one with -1.

    A streaming aggregation would emit only the new record. Each task first deduplicates by variant
    to limit skew from hot keys. A state row holds the variants of one product, so a batch reads
    only the state of its own products. The query must run in update mode.

    Every state row a batch touches costs one Python call. If batches cover much of the catalogue,
    set ``num_buckets`` to hash the variants into that many state rows instead. The bucket count
    must not change for the lifetime of the checkpoint.
    """
    schema = to_ddl(LAST_RECORD_TYPES)
    df = drinks_df.select(*LAST_RECORD_TYPES).mapInArrow(
        _get_latest_per_variant, schema
    )
    if num_buckets:
        df = df.withColumn("bucket", pmod(xxhash64(*VARIANT_FIELDS), lit(num_buckets)))
    return df.groupBy(
        "bucket" if num_buckets else "product_name"
    ).applyInPandasWithState(
        _update_variant_state,
        outputStructType=f"{schema}, sign int",
        stateStructType=f"records array<struct<{schema}>>",
        outputMode="update",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )


def _get_latest_per_variant(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sorted_table = pa.table(batch).sort_by("rec_offset")
        by_variant = sorted_table.group_by(list(VARIANT_FIELDS), use_threads=False)
        latest = by_variant.aggregate([("rec_offset", "last"), ("calories", "last")])
        yield from latest.rename_columns(batch.column_names).to_batches()


def _update_variant_state(
    key: tuple[str | int], batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Upsert each variant's latest record into the state and yield the signed changes.

    Record tuples start with the variant key, so records of the same variant compare by offset.
    """
    key_len = len(VARIANT_FIELDS)
    old = {
        record[:key_len]: tuple(record)
        for record in (state.get[0] if state.exists else ())
    }
    new = dict(old)
    for batch in batches:
        for record in map(
            tuple, batch.to_numpy(object)[:, : len(LAST_RECORD_TYPES)].tolist()
        ):
            new[record[:key_len]] = max(record, new.get(record[:key_len], record))
    state.update((list(new.values()),))

    changed_variants = [
        variant for variant, record in new.items() if record != old.get(variant)
    ]
    changes = [(*new[variant], 1) for variant in changed_variants]
    changes += [(*old[variant], -1) for variant in changed_variants if variant in old]
    if changes:
        yield pd.DataFrame(changes, columns=[*LAST_RECORD_TYPES, "sign"], dtype=object)
