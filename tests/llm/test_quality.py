import zlib

import numpy as np
import pytest

from brewline.llm.byte_network import ByteNetwork, Chunks, train
from brewline.llm.quality import drop_low_quality, fit_quality_model, score_quality
from brewline.llm.queries import quality_scores
from tests.builders import make_df
from tests.comparison import assert_rows_equal
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    documents,
    prose,
    stored,
    with_conflicting_columns,
    write_corpus,
)


def junk(words, seed):
    """Generate deliberately corrupted text."""
    return prose(words, seed).replace(" ", "### ")


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


@pytest.fixture(scope="module")
def model():
    texts = [
        generate_text(40, seed).encode()
        for seed in range(30)
        for generate_text in (junk, prose)
    ]
    return train(texts, [0, 1] * 30, steps=100)


def test_predicts_held_out_labels_accurately(spark, medium_dir):
    scored_by_id = {
        row.doc_id: row for row in quality_scores(spark, medium_dir).collect()
    }
    assert len(scored_by_id) == len(stored(medium_dir, "documents", "doc_id"))
    assert all(
        row.held_out == is_held_out(doc_id) for doc_id, row in scored_by_id.items()
    )
    labels = stored(medium_dir, "labels", "doc_id", "quality")
    for expected_label in (0, 1):
        ids = [
            doc_id
            for doc_id, label in labels
            if label == expected_label and is_held_out(doc_id)
        ]
        assert (
            np.mean(
                [scored_by_id[doc_id].predicted == expected_label for doc_id in ids]
            )
            >= 0.95
        )


def test_held_out_labels_do_not_affect_scores(spark, small_dir, tmp_path):
    labels = stored(small_dir, "labels", "doc_id", "quality")
    flipped = [(doc_id, label ^ is_held_out(doc_id)) for doc_id, label in labels]
    texts = stored(small_dir, "documents", "doc_id", "text")[::-1]
    changed_dir = write_corpus(tmp_path, {"documents": texts, "labels": flipped})
    before, after = (
        dict(quality_scores(spark, data_dir).select("doc_id", "score").collect())
        for data_dir in (small_dir, changed_dir)
    )
    assert after == pytest.approx(before, abs=1e-5)


def test_gradient_matches_finite_differences(model):
    network = ByteNetwork(*(weights.astype(np.float64) / 3 for weights in model))
    texts = [prose(50, 0).encode(), b"", b"abcd abcd abcd!"]
    labels = np.array([1, 1, 0])

    def compute_loss():
        probabilities = network.probabilities(texts)
        return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()

    for weights, gradients in zip(network, network.gradient(texts, labels)):
        index = np.unravel_index(np.abs(gradients).argmax(), gradients.shape)
        base_loss = compute_loss()
        weights[index] += 1e-7
        assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
            gradients[index], rel=1e-3
        )
        weights[index] -= 1e-7


@pytest.mark.parametrize("length", [1, 120, 128, 129, 248, 249, 256])
def test_chunks_overlap_and_cover_every_byte(length):
    symbols, _ = Chunks([bytes(range(length))]).inputs()
    assert set(range(length)) <= set(symbols.ravel())
    assert all(
        set(chunk) & set(next_chunk) for chunk, next_chunk in zip(symbols, symbols[1:])
    )


def test_clean_prefix_does_not_mask_corrupted_text(model):
    prefix = prose(2_000, "opening")
    texts = [prefix + prose(20_000, 0), prefix + junk(20_000, 0)]
    clean_score, corrupted_score = model.probabilities(
        [text.encode() for text in texts]
    )
    assert clean_score > 0.9 and corrupted_score < 0.1


@pytest.mark.parametrize(
    "rows", [[*EDGE_CASE_DOCUMENTS, (10, junk(50, 0))], []], ids=["odd", "empty"]
)
def test_row_score_depends_only_on_text(spark, model, rows):
    input_df = with_conflicting_columns(documents(spark, rows))
    expected_scores = [
        model.probabilities([(text or "").encode()])[0] for _, text in rows
    ]
    scored_rows = score_quality(input_df, model).collect()
    assert [row.doc_id for row in scored_rows] == [doc_id for doc_id, _ in rows]
    assert [row.score for row in scored_rows] == pytest.approx(
        expected_scores, abs=1e-5
    )

    filtered_df = drop_low_quality(input_df, model)
    assert filtered_df.columns == input_df.columns
    expected = [row for row, score in zip(rows, expected_scores) if score >= 0.5]
    assert_rows_equal(filtered_df.select("doc_id", "text"), expected)


def test_accepts_all_documents_when_no_labels_are_valid(spark):
    input_df = documents(spark, EDGE_CASE_DOCUMENTS)
    labels_df = make_df(
        spark, [(1, None), (None, 1), (2, 7), (404, 0)], "doc_id bigint, quality int"
    )
    scored_df = score_quality(input_df, fit_quality_model(input_df, labels_df))
    assert {(row.score, row.predicted) for row in scored_df.collect()} == {(0.5, 1)}


def test_model_trains_on_edge_case_rows(spark):
    input_df = with_conflicting_columns(documents(spark, EDGE_CASE_DOCUMENTS))
    labels = [(doc_id, int(bool(text))) for doc_id, text in EDGE_CASE_DOCUMENTS]
    fitted_model = fit_quality_model(
        input_df, make_df(spark, labels, "doc_id bigint, quality int"), steps=100
    )
    empty_score, nonempty_score = fitted_model.probabilities(
        [b"", prose(30, 0).encode()]
    )
    assert empty_score < 0.5 < nonempty_score
