"""Helpers for processing Arrow record batches in Python workers."""

import gc
from array import array
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

Built = TypeVar("Built")

_TARGET_BATCH_BYTES = 4 << 20
_REMEMBERED_BYTES = 40 << 20


def doc_id_ddl(documents: DataFrame) -> str:
    """Return the DDL for the ``doc_id`` column, for output schemas that pass it through."""
    return f"doc_id {documents.schema['doc_id'].dataType.simpleString()}"


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split batches so that ``column`` exceeds the target byte size by at most one value."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).to_numpy()
        slice_ids = (np.cumsum(lengths) - lengths) // _TARGET_BATCH_BYTES
        starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)
            # Arrow's memory pool would otherwise retain the peak allocation from processing a slice.
            pa.default_memory_pool().release_unused()


def cache_per_worker(
    spark: SparkSession, build: Callable[..., Built], *arguments: object
) -> Callable[[], Built]:
    """Return a getter for tasks that lazily computes ``build(*arguments)`` once per Python worker.

    The arguments are broadcast, and the result stays cached while the worker keeps that broadcast.
    """
    broadcast = spark.sparkContext.broadcast({"arguments": arguments})

    def get_or_build() -> Built:
        cache = broadcast.value
        if "built" not in cache:
            # Objects cached in this worker by earlier jobs are freed only by the cyclic GC.
            gc.collect()
            cache["built"] = build(*cache["arguments"])
        return cache["built"]

    return get_or_build


class CachedWordEncoder:
    """Encodes words as lists of 32-bit codes, calling ``encode`` only on cache misses.

    Most words in a corpus are repeats, which are never converted to Python objects. The cache is
    bounded in size; eviction affects performance but not results.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable[list[int]]]) -> None:
        self._encode = encode
        self._words = pa.array([], pa.string())
        self._codes = pa.array([], pa.list_(pa.uint32()))

    def of(self, word_lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Encode the word lists and return the flattened codes with each list's offsets."""
        dict_encoded = word_lists.flatten().dictionary_encode()
        codes = self._look_up(dict_encoded.dictionary.cast(pa.string())).take(
            dict_encoded.indices
        )
        word_offsets = word_lists.offsets.to_numpy()
        return (
            codes.flatten().to_numpy(),
            codes.offsets.to_numpy()[word_offsets - word_offsets[0]],
        )

    def _look_up(self, distinct_words: pa.Array) -> pa.Array:
        query_indices = pc.index_in(self._words, value_set=distinct_words)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[query_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            query_indices.is_valid()
        ).to_numpy()

        misses = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        blocks = (
            misses.slice(start, 4096).to_pylist()
            for start in range(0, len(misses), 4096)
        )
        encoded = [_to_list_array(self._encode(block)) for block in blocks]
        self._words = pa.concat_arrays([self._words, misses])
        self._codes = pa.concat_arrays([self._codes, *encoded])

        codes = self._codes.take(cache_indices)
        if self._words.nbytes + self._codes.nbytes > _REMEMBERED_BYTES:
            self._words, self._codes = distinct_words, codes
        return codes


def _to_list_array(code_lists: Iterable[list[int]]) -> pa.Array:
    """Build an Arrow list array, releasing each input list immediately to reduce GC overhead."""
    values, offsets = array("I"), array("i", [0])
    for codes in code_lists:
        values.extend(codes)
        offsets.append(len(values))
    return pa.ListArray.from_arrays(np.asarray(offsets), np.asarray(values))
