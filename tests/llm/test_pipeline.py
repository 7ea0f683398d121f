import pytest

import corpus_pipeline
from brewline.llm.corpus import read_corpus
from brewline.session import materialize
from tests.llm.samples import EDGE_CASE_DOCUMENTS, prose, write_corpus


def test_each_stage_drops_only_the_expected_documents(spark, tmp_path):
    clean_docs = {n: prose(2_000 if n == 1 else 150, n) for n in range(60)}
    item = prose(30, "item")
    # Synthetic documents for each of the four filters to drop. The first group is deliberately corrupted text.
    rejects_by_stage = [
        {n: prose(150, n).replace(" ", "!! ") for n in range(100, 130)},
        {-1: clean_docs[0]},
        {200: f"{clean_docs[1]} and more"},
        {300: f"{prose(100, 'before')} {item} {prose(100, 'after')}"},
    ]
    texts = clean_docs | {
        n: text for cases in rejects_by_stage for n, text in cases.items()
    }
    labels = [(n, int(n in clean_docs)) for n in [*clean_docs, *rejects_by_stage[0]]]
    tables = {"documents": texts.items(), "labels": labels, "benchmark": [(0, item)]}
    data_dir = write_corpus(tmp_path, tables)

    input_df = docs_df = read_corpus(spark, data_dir, "documents")
    remaining_ids = set(texts)
    for (name, stage), dropped in zip(
        corpus_pipeline.STAGES, [*rejects_by_stage, {}], strict=True
    ):
        assert docs_df.dtypes == input_df.dtypes
        docs_df = materialize(stage(spark, docs_df, data_dir))
        remaining_ids -= set(dropped)
        assert {row.doc_id for row in docs_df.collect()} == remaining_ids, name


@pytest.mark.parametrize(
    ("rows", "staying"),
    [(EDGE_CASE_DOCUMENTS, [-7, 2, 4, 5, 5, 9, 2**63 - 1, None]), ([], [])],
    ids=["odd", "empty"],
)
def test_pipeline_handles_edge_case_rows(spark, tmp_path, rows, staying):
    pieces_df = corpus_pipeline.run(spark, write_corpus(tmp_path, {"documents": rows}))
    first_pieces_df = pieces_df.filter("start = 0").orderBy(
        pieces_df.doc_id.asc_nulls_last()
    )
    assert [row.doc_id for row in first_pieces_df.collect()] == staying
