"""Near-duplicate detection with 64-bit SimHash fingerprints and deletion-variant signatures.

If two fingerprints within Hamming distance d are split into d // 2 + 1 segments, at least one
segment differs in at most one bit. Each distinct segment value is indexed by its variants, each of
which replaces one bit with a wildcard. A variant matches only two values, so the equi-join on
variants has no skew. Fingerprints that share a value, or whose values share a variant, form a
candidate bucket that is then verified.

Exact duplicates are cheap because only distinct fingerprints are searched. Each bucket emits a
spanning forest rather than all of its edges. Buckets too large for one task are split recursively
on the bits in which their members can still differ, so no match is lost.
"""

import re
from collections.abc import Iterator
from itertools import chain, islice, repeat, tee

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    struct,
    xxhash64,
)

from brewline.llm.batches import doc_id_ddl
from brewline.llm.corpus import (
    select_id_and_bytes,
    with_row_ids,
    deduplicate_rows,
    drop_by_row_id,
)
from brewline.operators.graphs import connected_components
from brewline.operators.keyed import join_lookup, union_all
from brewline.session import materialize

HASH_SEED = 42

_SHINGLE_BATCH_SIZE = 1 << 15
_WHOLE_WORDS = re.compile(rb"(?s).{1,1000000}\S*")


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    max_bucket_size: int = 4096,
) -> DataFrame:
    """Return each ``doc_id`` with its ``fingerprint`` and near-duplicate ``component_id``.

    Documents match if their fingerprints differ in at most ``max_distance`` bits. Matches are
    grouped into connected components, each identified by its minimum ``doc_id``. Texts without
    words have fingerprint 0 and are matched as usual. Documents with null IDs can connect others,
    but ``component_id`` is null only if the component has no other ID.

    ``max_bucket_size`` limits how many fingerprints are verified together and affects only
    performance. Long texts are not truncated, duplicate rows are preserved, other columns are
    ignored, and empty input returns no rows.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("The distance must be from 0 to 63 bits.")
    fingerprints = materialize(compute_fingerprints(documents, shingle_words))
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id"))
    )
    components = connected_components(
        _find_similarity_edges(distinct, max_distance, max_bucket_size)
    )

    joined = join_lookup(
        distinct, components.withColumnRenamed("name", "fingerprint"), ["fingerprint"]
    )
    matched = joined.filter(col("least").isNotNull())
    component_ids = matched.groupBy("least").agg(F.min("least_id").alias("group_id"))
    unmatched = joined.filter(col("least").isNull()).select("fingerprint", "least_id")
    assignments = unmatched.union(
        join_lookup(matched, component_ids, ["least"]).select("fingerprint", "group_id")
    )
    # Materializing discards the partitioning, which lets Spark split skewed fingerprint keys.
    labels = materialize(assignments.toDF("fingerprint", "component_id"))
    # Avoid a broadcast: with nearly one label per document, it would grow with the corpus.
    return join_lookup(fingerprints, labels.hint("merge"), ["fingerprint"])


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row per component: the one with the minimum ID, deduplicated if repeated."""
    components = find_near_duplicates(
        with_row_ids(documents), shingle_words, max_distance
    )
    is_canonical = col("doc_id") == col("component_id")
    return deduplicate_rows(
        drop_by_row_id(documents, components.filter(~is_canonical)),
        components.filter(is_canonical),
    )


def compute_fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return each ``doc_id`` with its SimHash ``fingerprint`` as a signed 64-bit integer.

    Text is ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``shingle_words``
    words forms a single shingle. A fingerprint bit is set if it is set in the XXH64 hash of more
    than half of the shingles.
    """

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = [
                _fingerprint(text.as_py(), shingle_words) for text in batch["text"]
            ]
            yield batch.set_column(1, "fingerprint", pa.array(fingerprints, pa.int64()))

    schema = f"{doc_id_ddl(documents)}, fingerprint bigint"
    return select_id_and_bytes(documents).mapInArrow(fingerprint_batches, schema)


def _fingerprint(text: bytes, shingle_words: int) -> int:
    hashes = map(
        xxhash.xxh64_intdigest, _shingles(text, shingle_words), repeat(HASH_SEED)
    )
    bit_counts = np.zeros(64, np.int64)
    shingle_count = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        shingle_count += len(batch)
    return int(np.packbits(2 * bit_counts > shingle_count).view(np.int64)[0])


def _shingles(text: bytes, shingle_words: int) -> Iterator[bytes]:
    """Generate word shingles lazily to avoid holding every word of a long text in memory."""
    words = chain.from_iterable(
        chunk[0].lower().split() for chunk in _WHOLE_WORDS.finditer(text)
    )
    first_words = list(islice(words, shingle_words))
    iterators = tee(chain(first_words, words), len(first_words))
    return map(
        b" ".join,
        zip(*(islice(it, offset, None) for offset, it in enumerate(iterators))),
    )


def _find_similarity_edges(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int
) -> DataFrame:
    """Return edges that form the same components as all fingerprint pairs within the distance."""
    num_segments = max_distance // 2 + 1
    cells = fingerprints.select(
        lit(0).alias("cell"), col("fingerprint").alias("bits"), "fingerprint"
    )
    width, edge_dfs = 64, []
    while True:
        candidates = materialize(_assign_buckets(cells, width, num_segments))
        width -= width // num_segments
        needs_split = (col("size") > max_bucket_size) & lit(width >= num_segments)
        edge_dfs.append(
            _verify_candidates(candidates.filter(~needs_split), max_distance)
        )
        cells = candidates.filter(needs_split).withColumnRenamed("bucket", "cell")
        if cells.isEmpty():
            return union_all(edge_dfs)


def _assign_buckets(cells: DataFrame, width: int, num_segments: int) -> DataFrame:
    """Within each cell, bucket fingerprints whose ``bits`` differ by at most one bit in a segment.

    Returns the ``bucket``, its ``size``, the ``fingerprint`` and its ``bits`` outside that segment.
    """
    length = width // num_segments
    segment_cols = [
        _extract_segment(start, length, width)
        for start in range(0, num_segments * length, length)
    ]
    segments = cells.select("fingerprint", inline(array(*segment_cols)))
    value_counts = segments.groupBy("segment", "value").agg(count("*").alias("size"))

    wildcards = array(*(shiftleft(lit(1).cast("bigint"), bit) for bit in range(length)))
    variants = value_counts.withColumn("wildcard", explode(wildcards)).withColumn(
        "variant", col("value").bitwiseOR(col("wildcard"))
    )
    is_bit_set = col("value") == col("variant")
    set_variants = variants.filter(is_bit_set).withColumnsRenamed(
        {"value": "other", "size": "other_size"}
    )
    # Force a sort-merge join: Spark underestimates the exploded variants and would broadcast them.
    unset_variants = variants.filter(~is_bit_set).hint("merge")
    neighbours = unset_variants.join(set_variants, ["variant", "wildcard", "segment"])

    neighbour_buckets = neighbours.select(
        "segment",
        xxhash64("segment", "value", "other").alias("bucket"),
        (col("size") + col("other_size")).alias("size"),
        array("value", "other").alias("value"),
    ).withColumn("value", explode("value"))
    exact_buckets = value_counts.filter(col("size") > 1).withColumn(
        "bucket", xxhash64("segment", "value")
    )
    buckets = neighbour_buckets.unionByName(exact_buckets)
    # The filter makes this an inner join, so without the hint Spark could broadcast the segments.
    bucketed = join_lookup(segments.hint("merge"), buckets, ["segment", "value"])
    return bucketed.filter(col("bucket").isNotNull()).select(
        "bucket", "size", "fingerprint", "bits"
    )


def _extract_segment(start: int, length: int, width: int) -> Column:
    """Return a struct of a segment's per-cell key, its value, and the remaining ``bits``."""
    high_bits = _bit_range(start + length, width - start - length)
    return struct(
        xxhash64("cell", lit(start)).alias("segment"),
        _bit_range(start, length).alias("value"),
        shiftleft(high_bits, start).bitwiseOR(_bit_range(0, start)).alias("bits"),
    )


def _bit_range(start: int, length: int) -> Column:
    if length == 0:
        return lit(0).cast("bigint")
    return shiftrightunsigned(shiftleft("bits", 64 - start - length), 64 - length)


def _verify_candidates(candidates: DataFrame, max_distance: int) -> DataFrame:
    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets = (bucket.values.to_numpy() for bucket in batch["members"])
            edges = chain.from_iterable(
                _spanning_edges(bucket, max_distance) for bucket in buckets
            )
            endpoints = np.fromiter(edges, np.dtype((np.int64, 2)))
            yield pa.record_batch({"one": endpoints[:, 0], "other": endpoints[:, 1]})

    sorted_members = sort_array(collect_list("fingerprint")).alias("members")
    buckets = candidates.groupBy("bucket").agg(sorted_members).select("members")
    return buckets.mapInArrow(verify_batches, "one bigint, other bigint")


def _spanning_edges(
    unvisited: np.ndarray, max_distance: int
) -> Iterator[tuple[int, int]]:
    """Yield edges from the first fingerprint of each connected component to its other members."""
    while len(unvisited) > 1:
        root, unvisited = int(unvisited[0]), unvisited[1:]
        frontier = [root]
        while frontier and len(unvisited):
            is_neighbour = (
                np.bitwise_count((unvisited ^ frontier.pop()).view(np.uint64))
                <= max_distance
            )
            neighbours = unvisited[is_neighbour].tolist()
            unvisited = unvisited[~is_neighbour]
            frontier += neighbours
            yield from zip(repeat(root), neighbours)
