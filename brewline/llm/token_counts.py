"""Token counting for unigram tokenizers without materializing the tokens.

An Aho-Corasick automaton finds the vocabulary pieces in a word, and a Viterbi pass tracks only the
best score and its token count at each position, with no lattice, backpointers or token IDs.
Lookback is limited to the longest piece, so the state stays small even for text without spaces.

Counts match the ``tokenizers`` library's ``Unigram`` model with the ``Metaspace`` pre-tokenizer.
Text is not normalised, so apply the tokenizer's normaliser first if it has one.
"""

import heapq
import math
from collections import deque
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from brewline.llm.batches import (
    CachedWordEncoder,
    doc_id_ddl,
    cache_per_worker,
    split_batches_by_size,
)
from brewline.llm.corpus import select_id_and_text

WORD_START = "\N{LOWER ONE EIGHTH BLOCK}"

# Subtracted from the minimum piece score to get the score of an unknown character.
_UNKNOWN_PENALTY = 10.0


@dataclass(frozen=True)
class UnigramVocabulary:
    """Vocabulary pieces and their scores.

    With ``byte_fallback``, an unknown character counts as one token per UTF-8 byte. Without it,
    consecutive unknown characters count as a single token.
    """

    scores: Mapping[str, float]
    byte_fallback: bool = False

    @classmethod
    def from_sentencepiece(cls, model_file: str) -> "UnigramVocabulary":
        """Load a SentencePiece vocabulary, treating control strings such as ``<s>`` as plain text.

        BPE models are also loaded as unigram vocabularies. Their counts come from the best-scoring
        segmentation, which may differ from the one produced by the BPE merges.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        reserved_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        normal_ids = [
            piece_id
            for piece_id in ids
            if not any(check(piece_id) for check in reserved_checks)
        ]
        scores = {
            model.id_to_piece(piece_id): model.get_score(piece_id)
            for piece_id in normal_ids
        }
        return cls(scores, byte_fallback=any(map(model.is_byte, ids)))


def count_tokens(documents: DataFrame, vocabulary: UnigramVocabulary) -> DataFrame:
    """Return each ``doc_id`` with the ``n_bytes`` and ``n_tokens`` of its full text.

    Both are 0 for null or empty text. Rows with null or duplicate IDs are counted as usual, other
    columns are ignored, and empty input returns no rows.
    """
    get_encoder = cache_per_worker(
        documents.sparkSession,
        lambda scores, byte_fallback: CachedWordEncoder(
            _PieceCounter(scores, byte_fallback).count_all
        ),
        dict(vocabulary.scores),
        vocabulary.byte_fallback,
    )

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "text"):
            # Every word is prefixed with WORD_START, so a leading space must not add an extra word.
            texts = pc.replace_substring(batch["text"], WORD_START, " ")
            has_leading_space = pc.starts_with(texts, " ").to_numpy(
                zero_copy_only=False
            )
            counts, offsets = get_encoder().of(pc.split_pattern(texts, " "))
            prefix_sums = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
            n_bytes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
            n_tokens = np.where(
                n_bytes > 0,
                prefix_sums[offsets[1:]]
                - prefix_sums[offsets[:-1] + has_leading_space],
                0,
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "n_bytes": n_bytes, "n_tokens": n_tokens}
            )

    schema = f"{doc_id_ddl(documents)}, n_bytes bigint, n_tokens bigint"
    return select_id_and_text(documents).mapInArrow(count_batches, schema)


class _PieceCounter:
    def __init__(self, scores: Mapping[str, float], byte_fallback: bool) -> None:
        self._byte_fallback = byte_fallback
        self._unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        self._characters = {piece for piece in scores if len(piece) == 1}
        self._longest = max(map(len, scores))
        self._pieces = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._pieces.add_word(piece, (len(piece), score, True))
        self._pieces.make_automaton()

    def count_all(self, words: list[str]) -> list[list[int]]:
        return [[self._count(WORD_START + word)] for word in words]

    def _count(self, word: str) -> int:
        """Return the number of tokens in the best-scoring segmentation of ``word``.

        Matches are ordered by end position, longest first, and only a strictly higher score
        replaces the current best. Ties therefore go to the segmentation with the longest last piece.
        """
        matches = self._pieces.iter(word)
        if not self._characters.issuperset(word):
            matches = heapq.merge(
                matches, self._unknown_characters(word), key=itemgetter(0)
            )

        # A match ends at every character, so index -length holds the prefix preceding a piece.
        scores = deque([0.0], self._longest)
        counts = deque([0], self._longest)
        position = 0
        best_score = -math.inf
        n_tokens = 0
        last_unknown = None
        for end, (length, score, is_known) in matches:
            if end != position:
                scores.append(best_score)
                counts.append(n_tokens)
                position, best_score = end, -math.inf
            if (total_score := scores[-length] + score) > best_score:
                best_score = total_score
                if is_known:
                    n_tokens = counts[-length] + 1
                elif self._byte_fallback:
                    n_tokens = counts[-1] + len(word[end].encode())
                else:
                    n_tokens = counts[-1] + (end - 1 != last_unknown)
                    last_unknown = end
        return n_tokens

    def _unknown_characters(
        self, word: str
    ) -> Iterator[tuple[int, tuple[int, float, bool]]]:
        for position, character in enumerate(word):
            if character not in self._characters:
                yield position, (1, self._unknown_score, False)
