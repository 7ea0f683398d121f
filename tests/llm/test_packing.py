import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from brewline.llm import packing
from brewline.llm.corpus import tokenizer_file
from brewline.llm.packing import (
    Piece,
    TokenizerConfig,
    attention_cost,
    balance_steps,
    explode_pieces,
    pack_documents,
    plan_sequences,
)
from brewline.llm.queries import packed_pieces, get_tokenizer_config
from tests.comparison import assert_rows_equal, rows_of
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    documents,
    prose,
    stored,
    with_conflicting_columns,
)


def expected_token_ids(config, rows):
    tokenizer = Tokenizer.from_file(config.tokenizer_file)
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        yield doc_id, [*ids, config.end_id]


def assert_contiguous(spans):
    end = 0
    for start, length in sorted(spans):
        assert start == end and length > 0
        end += length
    return end


def test_stored_documents_pack_with_at_most_one_partial_sequence(spark, small_dir):
    ids_by_doc = dict(
        expected_token_ids(
            get_tokenizer_config(), stored(small_dir, "documents", "doc_id", "text")
        )
    )
    doc_spans = defaultdict(list)
    sequence_spans = defaultdict(list)
    for piece in packed_pieces(spark, small_dir).collect():
        token_ids = ids_by_doc[piece.doc_id]
        assert piece.doc_tokens == len(token_ids)
        assert piece.ids_crc32 == zlib.crc32(
            np.array(token_ids[piece.start :][: piece.length], "<u4")
        )
        doc_spans[piece.doc_id].append((piece.start, piece.length))
        sequence_spans[piece.sequence_id, piece.window].append(
            (piece.offset, piece.length)
        )

    assert all(
        assert_contiguous(doc_spans[doc_id]) == len(token_ids)
        for doc_id, token_ids in ids_by_doc.items()
    )
    gaps = [
        window - assert_contiguous(spans)
        for (_, window), spans in sequence_spans.items()
    ]
    assert min(gaps) == 0 and sum(gap > 0 for gap in gaps) <= 1
    assert len({window for _, window in sequence_spans}) > 1


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_packs_each_token_of_edge_case_rows_exactly_once(spark, name):
    config = TokenizerConfig(
        tokenizer_file(name), 7, word_by_word=name.startswith("word")
    )
    rows = [*EDGE_CASE_DOCUMENTS, *[(8, prose(50, "repeated"))] * 400]
    input_df = with_conflicting_columns(documents(spark, rows))
    sequences_df = pack_documents(input_df, config, pool_bytes=20_000)
    assert sequences_df.count() == sequences_df.select("sequence_id").distinct().count()

    actual, expected = Counter(), Counter()
    for piece in explode_pieces(sequences_df).collect():
        ids = np.frombuffer(piece.ids, "<u4").tolist()
        actual.update((piece.doc_id, *token) for token in enumerate(ids, piece.start))
    for doc_id, ids in expected_token_ids(config, rows):
        expected.update((doc_id, *token) for token in enumerate(ids))
    assert actual == expected


def test_per_word_encoding_matches_full_text_encoding():
    rng = random.Random(6)
    alphabet = [
        *map(chr, range(0x180)),
        *"aeinstJÉß'.,! " * 30,
        *"\u0301\u030c\u2003ΣŉЖ漢",
    ]
    texts = ["".join(rng.choices(alphabet, k=40)) for _ in range(5_000)]
    tokenizer_json = Path(get_tokenizer_config().tokenizer_file).read_text(
        encoding="utf-8"
    )
    word_encoder, text_encoder = (
        packing._build_encoder(tokenizer_json, by_word) for by_word in (True, False)
    )
    np.testing.assert_equal(
        word_encoder(pa.array(texts)), text_encoder(pa.array(texts))
    )


def test_output_is_independent_of_partitioning(spark):
    input_df = documents(spark, [(n, prose(n, n)) for n in range(300)])
    coalesced_df, repartitioned_df = (
        explode_pieces(pack_documents(df, get_tokenizer_config(), pool_bytes=50_000))
        for df in (input_df.coalesce(1), input_df.repartition(7))
    )
    assert_rows_equal(coalesced_df, rows_of(repartitioned_df))


def test_duplicate_rows_are_distributed_across_all_pools(spark):
    input_df = documents(spark, [(None, "the same row again")] * 4_000)
    coalesced_df, repartitioned_df = (
        explode_pieces(pack_documents(df, get_tokenizer_config(), pool_bytes=10_000))
        for df in (input_df.coalesce(1), input_df.repartition(7))
    )
    assert_rows_equal(coalesced_df, rows_of(repartitioned_df))
    pool_sizes = Counter(
        piece.sequence_id >> 32 for piece in coalesced_df.filter("start = 0").collect()
    )
    assert (
        pool_sizes.total() == 4_000
        and len(pool_sizes) == 8
        and max(pool_sizes.values()) < 600
    )


def test_empty_input_returns_no_sequences(spark):
    assert pack_documents(documents(spark, []), get_tokenizer_config()).count() == 0


def test_gaps_in_long_windows_are_filled_from_shorter_tiers():
    assert plan_sequences([13, 2, 2, 3], tiers=[4, 8]) == {
        8: [[Piece(8, 0, 0)], [Piece(5, 0, 8), Piece(3, 3, 0)]],
        4: [[Piece(2, 2, 0), Piece(2, 1, 0)]],
    }
    assert plan_sequences([7, 3], tiers=[4, 8]) == {
        8: [[Piece(7, 0, 0), Piece(1, 1, 0)]],
        4: [[Piece(2, 1, 1)]],
    }


def test_steps_have_equal_size_and_balanced_attention_cost():
    rng = random.Random(4)
    lengths = [int(rng.lognormvariate(6.5, 1)) + 1 for _ in range(3_000)]
    sequences = plan_sequences(lengths, [1024, 4096])[4096]
    steps = balance_steps(sequences, 8)
    assert sorted(sequence for step in steps for sequence in step) == sorted(sequences)
    assert {len(step) for step in steps[:-1]} == {8}
    costs = [sum(map(attention_cost, step)) for step in steps[:-1]]
    assert max(costs) < 1.1 * min(costs)
