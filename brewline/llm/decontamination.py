"""Benchmark contamination detection in training documents using spaced-seed hashing.

A document overlaps a benchmark item if they share a token window, up to a few substitutions. With
``k`` substitutions allowed, window positions are assigned round-robin to ``k + 2`` groups, and each
mask hashes two groups and ignores the rest. At least two groups contain no substitutions, so at
least one mask gives both windows the same hash (seed).

Both sides are joined on the seed, and each candidate pair is verified token by token. A Bloom
filter of bounded size drops almost all non-matching training seeds before the shuffle. Windows are
deduplicated before the join, so a passage is verified once however many texts contain it. Hot
seeds, shared by many different windows of templated text, are first split using finer masks.

Tokens are runs of letters and digits, or single characters of scripts that don't use spaces.
Matching ignores case, Unicode normalisation form, punctuation and line breaks.
"""

import json
import math
import unicodedata
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bit_or,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    from_json,
    get,
    lit,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from brewline.llm.batches import (
    CachedWordEncoder,
    doc_id_ddl,
    cache_per_worker,
    split_batches_by_size,
)
from brewline.llm.corpus import select_id_and_text, with_row_ids, drop_by_row_id
from brewline.operators.keyed import join_lookup
from brewline.session import materialize

_UNSPACED_SCRIPTS = r"\p{Han}\p{Hiragana}\p{Katakana}"
_TOKEN = regex.compile(
    rf"(?V1)[[\p{{L}}\p{{M}}\p{{N}}]--[{_UNSPACED_SCRIPTS}]]+|[{_UNSPACED_SCRIPTS}]"
)

_FILTER_BITS_PER_SEED = 128
_MAX_FILTER_BITS = 1 << 28


@dataclass(frozen=True)
class OverlapConfig:
    """Overlap criteria: ``window`` consecutive tokens with at most ``substitutions`` mismatches.

    Items shorter than the window must match in full, with proportionally fewer substitutions. Items
    with fewer than ``shortest_item`` tokens are ignored because they could match by chance.
    """

    window: int = 13
    substitutions: int = 2
    shortest_item: int = 8

    def __post_init__(self) -> None:
        if not 2 <= self.substitutions + 2 <= self.shortest_item <= self.window:
            raise ValueError(
                "Expected 2 <= substitutions + 2 <= shortest_item <= window."
            )

    def substitutions_in(self, length: int) -> int:
        return self.substitutions * length // self.window


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Check every document for overlap with the ``benchmark`` items (``item_id``, ``text``).

    Returns ``doc_id``, ``contaminated``, the number of ``overlap_tokens`` and their ``spans``. Each
    span has zero-based ``start`` and ``end`` token offsets and the smallest ``item_id`` it overlaps.
    Rows are checked independently, even if their ids are null or duplicated. An empty benchmark
    flags no documents, and null or empty texts on either side never match. Long texts are not
    truncated, other columns are ignored, and empty input returns no rows.
    """
    keyed_documents = with_row_ids(documents)
    span = struct("start", "end", "item_id")
    overlaps = (
        _merge_windows(_find_overlapping_windows(keyed_documents, benchmark, config))
        .groupBy("doc_id")
        .agg(
            F.sum(col("end") - col("start")).alias("overlap_tokens"),
            sort_array(collect_list(span)).alias("spans"),
        )
    )
    return join_lookup(keyed_documents.select("doc_id"), overlaps, ["doc_id"]).select(
        "doc_id.doc_id",
        col("spans").isNotNull().alias("contaminated"),
        zeroifnull("overlap_tokens").alias("overlap_tokens"),
        coalesce("spans", array()).alias("spans"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop the documents that overlap any benchmark item. Rows are checked independently."""
    windows = _find_overlapping_windows(with_row_ids(documents), benchmark, config)
    return drop_by_row_id(documents, windows.select("doc_id").distinct())


def _find_overlapping_windows(
    documents: DataFrame, benchmark: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Return ``doc_id``, ``start``, ``end`` and ``item_id`` for each verified window match."""
    benchmark_seeds = materialize(
        _item_windows(benchmark, config)
        .groupBy("seeds", col("tokens").alias("item_tokens"))
        .agg(F.min("doc_id").alias("item_id"))
        .select(explode("seeds").alias("seed"), "item_tokens", "item_id")
    )
    seed_counts = dict(benchmark_seeds.groupBy(size("item_tokens")).count().collect())
    bloom_filter = _build_bloom_filter(benchmark_seeds, sum(seed_counts.values()))
    tolerances = {length: config.substitutions_in(length) for length in seed_counts}

    length = size("item_tokens")
    hamming_distance = sum(
        (~get("tokens", position).eqNullSafe(get("item_tokens", position))).cast("int")
        for position in range(config.window)
    )
    candidates = materialize(_training_windows(documents, tolerances, bloom_filter))
    distinct_windows = candidates.select("tokens", "seeds").distinct()
    verified = (
        _match_windows(
            distinct_windows.select(explode("seeds").alias("seed"), "tokens"),
            benchmark_seeds,
            tolerances,
        )
        .filter(hamming_distance * config.window <= length * config.substitutions)
        .groupBy("tokens", length.alias("length"))
        .agg(F.min("item_id").alias("item_id"))
    )
    return (
        join_lookup(candidates, verified, ["tokens"])
        .filter(col("length").isNotNull())
        .select(
            "doc_id", "start", (col("start") + col("length")).alias("end"), "item_id"
        )
    )


def _match_windows(
    training_seeds: DataFrame, benchmark_seeds: DataFrame, tolerances: Mapping[int, int]
) -> DataFrame:
    """Join training and benchmark windows on ``seed``, with bounded fan-out per training window.

    A seed is hot if more item windows share it than there are combinations of substituted positions.
    Its windows are rehashed once per combination, masking only those positions. Windows that share
    such a hash do overlap, so a single representative item window per hash is enough.
    """
    max_length = max(tolerances, default=0)
    mask_counts = [
        math.comb(length, tolerances.get(length, 0)) for length in range(max_length + 1)
    ]
    bucket_sizes = benchmark_seeds.groupBy(
        "seed", size("item_tokens").alias("length")
    ).count()
    hot_seeds = materialize(
        bucket_sizes.filter(col("count") > get(lit(mask_counts), "length"))
    )
    lengths = [row.length for row in hot_seeds.select("length").distinct().collect()]
    if not lengths:
        return training_seeds.join(benchmark_seeds, "seed")

    masked_positions = {
        length: list(combinations(range(length), tolerances[length]))
        for length in lengths
    }
    masks = from_json(
        lit(json.dumps(masked_positions)), "map<string,array<array<int>>>"
    )

    def rehash_hot_seeds(windows: DataFrame, tokens_col: str) -> DataFrame:
        def hash_with_mask(mask: Column) -> Column:
            return xxhash64(
                mask, F.filter(tokens_col, lambda _, i: ~array_contains(mask, i))
            )

        seeds = transform(masks[size(tokens_col).cast("string")], hash_with_mask)
        hot_windows = (
            windows.join(hot_seeds, "seed", "left_semi").drop("seed").distinct()
        )
        return hot_windows.withColumn("seed", explode(seeds))

    min_aggs = [F.min(name).alias(name) for name in ("item_tokens", "item_id")]
    representatives = (
        rehash_hot_seeds(benchmark_seeds, "item_tokens").groupBy("seed").agg(*min_aggs)
    )
    regular_matches = training_seeds.join(
        benchmark_seeds.join(hot_seeds, "seed", "left_anti"), "seed"
    )
    return regular_matches.unionByName(
        rehash_hot_seeds(training_seeds, "tokens").join(representatives, "seed")
    )


def _merge_windows(windows: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent windows into spans."""
    distinct_windows = windows.groupBy("doc_id", "start", "end").agg(
        F.min("item_id").alias("item_id")
    )
    window_spec = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        distinct_windows.withColumn("after_gap", col("start") > prev_max_end)
        .withColumn("span", count_if("after_gap").over(window_spec))
        .groupBy("doc_id", "span")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.min("item_id").alias("item_id"),
        )
    )


def _item_windows(benchmark: DataFrame, config: OverlapConfig) -> DataFrame:
    """Return all token windows of the benchmark items, each with one seed per mask."""

    def generate_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = CachedWordEncoder(_token_hashes)
        for batch in split_batches_by_size(batches, "text"):
            window_lengths = np.minimum(
                np.diff(_TokenisedBatch(batch, encoder).bounds), config.window
            )
            for length in np.unique(
                window_lengths[window_lengths >= config.shortest_item]
            ).tolist():
                tokenised = _TokenisedBatch(
                    batch.filter(window_lengths == length), encoder
                )
                yield tokenised.windows(length, config.substitutions_in(length))

    items = select_id_and_text(benchmark.select(col("item_id").alias("doc_id"), "text"))
    return items.mapInArrow(generate_windows, _window_schema(items))


def _training_windows(
    documents: DataFrame, tolerances: Mapping[int, int], bloom_filter: np.ndarray
) -> DataFrame:
    """Return candidate document windows, each with its seeds that pass the Bloom filter."""
    spark = documents.sparkSession
    get_encoder = cache_per_worker(spark, lambda: CachedWordEncoder(_token_hashes))
    broadcast_filter = spark.sparkContext.broadcast(bloom_filter)

    def generate_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "text"):
            tokenised = _TokenisedBatch(batch, get_encoder())
            for length, substitutions in tolerances.items():
                yield tokenised.windows(length, substitutions, broadcast_filter.value)

    return select_id_and_text(documents).mapInArrow(
        generate_windows, _window_schema(documents)
    )


def _window_schema(texts: DataFrame) -> str:
    return f"{doc_id_ddl(texts)}, start bigint, seeds array<bigint>, tokens array<int>"


class _TokenisedBatch:
    """Flattened token hashes for a batch of texts."""

    def __init__(self, batch: pa.RecordBatch, encoder: CachedWordEncoder) -> None:
        self._ids = batch["doc_id"]
        self._tokens, self.bounds = encoder.of(pc.ascii_split_whitespace(batch["text"]))

    def windows(
        self, length: int, substitutions: int, bloom_filter: np.ndarray | None = None
    ) -> pa.RecordBatch:
        """Return a row per window that fits in one text and has seeds passing the optional filter."""
        seeds_by_mask = []
        for seeds in self._seeds(length, substitutions):
            indices = (
                np.arange(len(seeds))
                if bloom_filter is None
                else _probe_bloom_filter(bloom_filter, seeds)
            )
            seeds_by_mask.append((indices, seeds[indices].view(np.int64)))
        positions, seeds = map(np.concatenate, zip(*seeds_by_mask))
        starts, counts = np.unique(positions, return_counts=True)
        seed_offsets = np.append(0, np.cumsum(counts)).astype(np.int32)

        rows = np.searchsorted(self.bounds, starts, side="right") - 1
        tokens = (
            self._tokens[starts[:, None] + np.arange(length)].view(np.int32).ravel()
        )
        token_offsets = np.arange(len(starts) + 1, dtype=np.int32) * length
        windows = {
            "doc_id": self._ids.take(rows),
            "start": starts - self.bounds[rows],
            "seeds": pa.ListArray.from_arrays(
                seed_offsets, seeds[positions.argsort(kind="stable")]
            ),
            "tokens": pa.ListArray.from_arrays(token_offsets, tokens),
        }
        return pa.record_batch(windows).filter(starts + length <= self.bounds[rows + 1])

    def _seeds(self, length: int, substitutions: int) -> Iterator[np.ndarray]:
        """Return one array of window hashes per mask, indexed by start position."""
        tokens = self._tokens.astype(np.uint64)
        num_windows = max(len(tokens) - length + 1, 0)
        group_hashes = np.zeros((substitutions + 2, num_windows), np.uint64)
        for position in range(length):
            weight = np.uint64(
                xxhash.xxh64_intdigest(b"%d of %d" % (position, length)) | 1
            )
            group_hashes[position % len(group_hashes)] += (
                tokens[position : position + num_windows] * weight
            )
        return (left + right for left, right in combinations(group_hashes, 2))


def _token_hashes(words: list[str]) -> list[list[int]]:
    return [
        [xxhash.xxh32_intdigest(token.encode()) for token in _tokens(word)]
        for word in words
    ]


def _tokens(word: str) -> list[str]:
    if word.isascii() and word.isalnum():
        return [word.lower()]
    return _TOKEN.findall(unicodedata.normalize("NFKC", word).casefold())


def _build_bloom_filter(benchmark_seeds: DataFrame, num_seeds: int) -> np.ndarray:
    """Build a Bloom filter as a byte array, setting one bit for each 32-bit half of every seed.

    Capping its size at ``_MAX_FILTER_BITS`` only adds false positives, which the join discards.
    """
    num_bits = min(_FILTER_BITS_PER_SEED << num_seeds.bit_length(), _MAX_FILTER_BITS)
    halves = array("seed", shiftrightunsigned("seed", 32))
    bit_indices = benchmark_seeds.select(explode(halves).alias("half")).select(
        col("half").bitwiseAND(num_bits - 1).alias("slot")
    )
    nonzero_words = (
        bit_indices.groupBy(shiftright("slot", 6).alias("word"))
        .agg(bit_or(expr("shiftleft(1L, int(slot & 63))")).alias("bits"))
        .toArrow()
    )
    words = np.zeros(num_bits // 64, "<i8")
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return words.view(np.uint8)


def _probe_bloom_filter(bloom_filter: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Return the indices of the seeds that may be in the Bloom filter."""

    def is_bit_set(halves: np.ndarray) -> np.ndarray:
        bit_indices = halves.view(np.int64) & (8 * len(bloom_filter) - 1)
        return (
            bloom_filter.take(bit_indices >> 3) >> (bit_indices.astype(np.uint8) & 7)
            & 1
        ).view(bool)

    indices = np.flatnonzero(is_bit_set(seeds))
    return indices[is_bit_set(seeds[indices] >> 32)]
