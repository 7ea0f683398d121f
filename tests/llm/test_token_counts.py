import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from brewline.llm import batches
from brewline.llm.corpus import tokenizer_file
from brewline.llm.queries import document_token_counts
from brewline.llm.token_counts import WORD_START, UnigramVocabulary, count_tokens
from tests.comparison import assert_rows_equal
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    documents,
    stored,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def vocabulary():
    return UnigramVocabulary.from_sentencepiece(tokenizer_file("piece_bpe_32k.model"))


def expected_token_counts(vocabulary, rows):
    """Yield (doc_id, byte count, token count) by fully encoding each text with the reference tokenizer."""
    reserved = ["<unk>", *(f"<0x{byte:02X}>" for byte in range(256))]
    pieces = (
        dict.fromkeys(reserved, max(vocabulary.scores.values())) | vocabulary.scores
    )
    tokenizer = Tokenizer(
        models.Unigram(list(pieces.items()), 0, vocabulary.byte_fallback)
    )
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace()
    for doc_id, text in rows:
        yield doc_id, len((text or "").encode()), len(tokenizer.encode(text or "").ids)


def test_counts_match_tokenizer_for_stored_documents(spark, small_dir, vocabulary):
    expected = expected_token_counts(
        vocabulary, stored(small_dir, "documents", "doc_id", "text")
    )
    assert_rows_equal(document_token_counts(spark, small_dir), expected)


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCUMENTS, []], ids=["odd", "empty"])
def test_counts_match_tokenizer_for_edge_case_rows(spark, vocabulary, rows):
    counts_df = count_tokens(
        with_conflicting_columns(documents(spark, rows)), vocabulary
    )
    assert_rows_equal(counts_df, expected_token_counts(vocabulary, rows))


@pytest.mark.parametrize("byte_fallback", [False, True])
@pytest.mark.parametrize("unit", [1.0, 0.1])
def test_counts_match_tokenizer_for_ties_and_unknown_characters(
    spark, byte_fallback, unit
):
    rng = random.Random(5)

    def generate_text(alphabet, max_length):
        return "".join(rng.choices(alphabet, k=rng.randint(1, max_length)))

    # Scores proportional to length make all segmentations tie, or differ only by rounding error.
    pieces = {"a", "b", *(generate_text(f"aabbé{WORD_START}", 4) for _ in range(60))}
    tied_vocabulary = UnigramVocabulary(
        {piece: -unit * len(piece) for piece in pieces - {"é"}}, byte_fallback
    )
    rows = [(n, generate_text(f"aaaabbbbé🙂 \n{WORD_START}", 25)) for n in range(2_000)]
    assert_rows_equal(
        count_tokens(documents(spark, rows), tied_vocabulary),
        expected_token_counts(tied_vocabulary, rows),
    )


@pytest.mark.parametrize(("remembered_bytes", "encoded_words"), [(1 << 20, 3), (0, 4)])
def test_cache_eviction_does_not_change_encoding(
    monkeypatch, remembered_bytes, encoded_words
):
    monkeypatch.setattr(batches, "_REMEMBERED_BYTES", remembered_bytes)
    cache_misses = []

    def encode(words):
        cache_misses.extend(words)
        return [list(word.encode()) for word in words]

    encoder = batches.CachedWordEncoder(encode)
    for texts in ([["ab", "c"], [], ["ab"]], [["c", "d"]], [["ab"]]):
        flat_codes, offsets = encoder.of(pa.array(texts))
        actual = [
            bytes(flat_codes[start:end].tolist())
            for start, end in zip(offsets, offsets[1:])
        ]
        assert actual == ["".join(words).encode() for words in texts]
    assert len(cache_misses) == encoded_words
