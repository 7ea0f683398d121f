"""Pack documents into training sequences of several context lengths.

A seeded hash partitions the documents into pools of a few megabytes, which also mixes their
sources. The texts are not shuffled again: one task tokenises a pool, plans its sequences and fills
them with token ids.

Within a pool, each document is assigned to the shortest tier (context length) that fits it. Tiers
are packed from longest to shortest, and unused space in a window is filled from the shorter tiers.
Finally, each tier's sequences are batched into training steps of equal size and similar attention
cost.
"""

import os
import re
import string
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, count, groupby, pairwise
from operator import itemgetter
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, lit, pmod, substring
from tokenizers import Tokenizer

from brewline.llm.batches import (
    CachedWordEncoder,
    doc_id_ddl,
    cache_per_worker,
    split_batches_by_size,
)
from brewline.llm.corpus import select_id_and_text
from brewline.llm.draws import assign_shuffle_keys

# Maps texts to a flat array of token ids and the offsets that delimit each text.
_Encoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

_PIECE_NUMERIC_FIELDS = ("start", "length", "doc_tokens", "offset")

_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PLAIN_WORD = re.compile(rf"([{_LETTERS}]+)([!#$%&*,.:;?]*)")


@dataclass(frozen=True)
class TokenizerConfig:
    """A ``tokenizers`` definition file and the end-of-document token id.

    Set ``word_by_word`` only if the tokenizer drops whitespace and encodes each run of letters
    independently. Workers then cache the token ids of each word, which is several times faster.
    """

    tokenizer_file: str
    end_id: int
    word_by_word: bool = False


class Piece(NamedTuple):
    """A span of ``length`` tokens at ``start`` in the document at index ``row`` of a pool."""

    length: int
    row: int
    start: int


def pack_documents(
    documents: DataFrame,
    tokenizer_config: TokenizerConfig,
    tiers: Sequence[int] = (512, 1024, 2048, 4096),
    step_tokens: int = 1 << 15,
    pool_bytes: int = 8 << 20,
    seed: int = 0,
) -> DataFrame:
    """Tokenise and pack documents, returning one row per training sequence.

    The output columns are ``sequence_id``, ``step_id``, ``window``, ``pieces`` and ``ids``.
    ``ids`` holds little-endian 32-bit token ids, without padding. They fill the ``window`` exactly
    in all but at most one sequence per pool. Each piece records its ``doc_id``, its ``start`` and
    ``length`` within that document's ``doc_tokens``, and its ``offset`` in the sequence. A step
    holds ``step_tokens`` tokens in windows of one size; a pool's last step of each size may hold
    fewer.

    Every token belongs to exactly one piece. A null or empty text yields only the end-of-document
    token, and a long text spans several sequences. Duplicate rows are each packed, and are
    distributed like any other rows. Other columns are ignored, and empty input produces no
    sequences. The result is independent of the input partitioning.
    """
    tiers = sorted(set(tiers))
    if not tiers or tiers[0] < 1 or step_tokens < tiers[-1]:
        raise ValueError(
            "Expected positive context sizes, none of them larger than a step."
        )
    get_encoder = cache_per_worker(
        documents.sparkSession,
        _build_encoder,
        Path(tokenizer_config.tokenizer_file).read_text(encoding="utf-8"),
        tokenizer_config.word_by_word,
    )
    end_id = tokenizer_config.end_id

    def pack_pools(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pool_id, pool_batches in groupby(
            _iter_pool_batches(batches, 2 * pool_bytes), itemgetter(0)
        ):
            sequence_ids = count(pool_id << 32)
            step_ids = count(pool_id << 32)
            for _, batch in pool_batches:
                tokenised = _TokenisedPool(batch, get_encoder(), end_id)
                for window, sequences in plan_sequences(
                    tokenised.lengths.tolist(), tiers
                ).items():
                    if steps := balance_steps(sequences, step_tokens // window):
                        yield tokenised.filled(steps, window, sequence_ids, step_ids)

    keyed = assign_shuffle_keys(select_id_and_text(documents), seed)
    num_end_tokens, text_bytes = keyed.totals()
    num_pools = (text_bytes + num_end_tokens) // pool_bytes + 1
    piece_ddl = ", ".join(
        [doc_id_ddl(documents), *(f"{name} bigint" for name in _PIECE_NUMERIC_FIELDS)]
    )
    return (
        keyed.rows.select("row.*", "key", pmod("key", lit(num_pools)).alias("pool"))
        .repartition("pool")
        .sortWithinPartitions("pool", "key", "doc_id")
        .mapInArrow(
            pack_pools,
            "sequence_id bigint, step_id bigint, window int, "
            f"pieces array<struct<{piece_ddl}>>, ids binary",
        )
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode the output of ``pack_documents`` into one row per piece, with its own ``ids``."""
    start_byte = (4 * col("offset") + 1).cast("int")
    num_bytes = (4 * col("length")).cast("int")
    ids = substring("ids", start_byte, num_bytes).alias("ids")
    return sequences.select("*", inline("pieces")).select(
        "doc_id",
        "start",
        "length",
        ids,
        "doc_tokens",
        "sequence_id",
        "offset",
        "window",
        "step_id",
    )


def plan_sequences(
    lengths: Sequence[int], tiers: Sequence[int]
) -> dict[int, list[list[Piece]]]:
    """Plan each tier's sequences from the documents' token counts. ``tiers`` must be ascending.

    A document longer than the longest tier is split into full windows, and the remainder is packed
    like any other document.
    """
    max_window = tiers[-1]
    sequences = {window: [] for window in tiers}
    pending = []
    for row, length in enumerate(lengths):
        tail_start = length - length % max_window
        sequences[max_window] += [
            [Piece(max_window, row, start)]
            for start in range(0, tail_start, max_window)
        ]
        if tail_start < length:
            pending.append(Piece(length - tail_start, row, tail_start))

    # Sorting by length groups the pending pieces by tier, so one list serves as every tier's queue.
    pending.sort()
    for shorter_window, window in reversed(list(pairwise([0, *tiers]))):
        while pending and pending[-1].length > shorter_window:
            sequences[window].append(_fill_window(pending, window))
    return sequences


def balance_steps(
    sequences: Sequence[list[Piece]], batch_size: int
) -> list[list[list[Piece]]]:
    """Assign sequences to steps in snake order, by descending attention cost.

    The cheapest sequences form a final partial step if the count doesn't divide evenly.
    """
    by_cost = sorted(sequences, key=attention_cost, reverse=True)
    steps = [[] for _ in range(len(by_cost) // batch_size)]
    for rank in range(len(steps) * batch_size):
        round_index, step_index = divmod(rank, len(steps))
        steps[-1 - step_index if round_index % 2 else step_index].append(by_cost[rank])
    remainder = by_cost[len(steps) * batch_size :]
    return [*steps, remainder] if remainder else steps


def attention_cost(sequence: Sequence[Piece]) -> int:
    """Count the attending token pairs when attention is restricted to each piece."""
    return sum(piece.length**2 for piece in sequence)


def _fill_window(pending: list[Piece], capacity: int) -> list[Piece]:
    """Greedily take the longest pieces that fit, splitting the shortest piece if none does."""
    sequence = []
    while capacity and pending:
        if num_fitting := bisect_left(pending, (capacity + 1,)):
            piece = pending.pop(num_fitting - 1)
        else:
            length, row, start = pending[0]
            piece, pending[0] = Piece(capacity, row, start), Piece(
                length - capacity, row, start + capacity
            )
        sequence.append(piece)
        capacity -= piece.length
    return sequence


class _TokenisedPool:
    """The token ids of each document in a pool."""

    def __init__(
        self, documents: pa.RecordBatch, encode: _Encoder, end_id: int
    ) -> None:
        self._doc_ids, self._ids = documents["doc_id"], []
        for batch in split_batches_by_size([documents], "text"):
            ids, offsets = encode(batch["text"])
            terminated_ids = np.insert(ids, offsets[1:], end_id)
            self._ids += np.split(
                terminated_ids, (offsets + np.arange(len(offsets)))[1:-1]
            )
        self.lengths = np.array([len(ids) for ids in self._ids])

    def filled(
        self,
        steps: Sequence[list[list[Piece]]],
        window: int,
        sequence_ids: Iterator[int],
        step_ids: Iterator[int],
    ) -> pa.RecordBatch:
        """Build the output batch for one tier's planned sequences."""
        sequences = list(chain.from_iterable(steps))
        lengths, rows, starts = np.array(list(chain.from_iterable(sequences))).T
        piece_counts = [len(sequence) for sequence in sequences]
        list_offsets = np.cumsum([0, *piece_counts])
        batch_offsets = np.cumsum(lengths) - lengths
        offsets = batch_offsets - np.repeat(
            batch_offsets[list_offsets[:-1]], piece_counts
        )
        numeric_fields = [starts, lengths, self.lengths[rows], offsets]
        pieces = pa.StructArray.from_arrays(
            [self._doc_ids.take(rows), *numeric_fields],
            ["doc_id", *_PIECE_NUMERIC_FIELDS],
        )
        return pa.record_batch(
            {
                "sequence_id": [next(sequence_ids) for _ in sequences],
                "step_id": np.repeat(
                    [next(step_ids) for _ in steps], list(map(len, steps))
                ),
                "window": np.full(len(sequences), window, np.int32),
                "pieces": pa.ListArray.from_arrays(
                    list_offsets.astype(np.int32), pieces
                ),
                "ids": pa.array(map(self._ids_of, sequences), pa.binary()),
            }
        )

    def _ids_of(self, sequence: Sequence[Piece]) -> bytes:
        slices = [
            self._ids[row][start : start + length] for length, row, start in sequence
        ]
        return np.concatenate(slices, dtype="<u4").tobytes()


def _iter_pool_batches(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield each pool's id with its rows concatenated into one batch.

    A pool that exceeds ``max_bytes`` because of very long texts is split into several batches.
    """

    def iter_slices() -> Iterator[tuple[tuple[int, int], pa.RecordBatch]]:
        bytes_by_pool = Counter()
        for batch in batches:
            keys = []
            lengths = pc.binary_length(batch["text"]).to_pylist()
            for pool_id, length in zip(batch["pool"].to_pylist(), lengths):
                keys.append((pool_id, bytes_by_pool[pool_id] // max_bytes))
                bytes_by_pool[pool_id] += length + 1
            start = 0
            for key, num_rows in Counter(keys).items():
                yield key, batch.slice(start, num_rows)
                start += num_rows

    for (pool_id, _), slices in groupby(iter_slices(), itemgetter(0)):
        yield pool_id, pa.concat_batches([batch_slice for _, batch_slice in slices])


def _build_encoder(definition: str, word_by_word: bool) -> _Encoder:
    # Each task gets one core, but by default the library starts a thread per core on the machine.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    def encode_full_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = pa.array(encode(texts.to_pylist()), pa.large_list(pa.uint32()))
        return ids.flatten().to_numpy(), ids.offsets.to_numpy()

    if not word_by_word:
        return encode_full_texts

    # Normalisation and pre-tokenisation cost more than the BPE merges, so plain words use a
    # translation table for both.
    translation_table = {
        ord(letter): _pre_tokenize_letter(tokenizer, letter) for letter in _LETTERS
    }
    encode_suffix = lru_cache(1024)(lambda suffix: encode([suffix])[0])
    apply_merges = tokenizer.model.tokenize

    def encode_word(word: str) -> list[int]:
        if match := _PLAIN_WORD.fullmatch(word):
            return [
                token.id
                for token in apply_merges(match[1].translate(translation_table))
            ] + encode_suffix(match[2])
        return encode([word])[0]

    word_encoder = CachedWordEncoder(
        lambda uncached_words: map(encode_word, uncached_words)
    )
    return lambda texts: word_encoder.of(pc.ascii_split_whitespace(texts))


def _pre_tokenize_letter(tokenizer: Tokenizer, letter: str) -> str:
    if tokenizer.normalizer is not None:
        letter = tokenizer.normalizer.normalize_str(letter)
    return "".join(part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(letter))
