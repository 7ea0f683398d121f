import hashlib
from collections import Counter, defaultdict

import pytest

from brewline.definitions import load_sql_definition
from brewline.llm import exact_dedup
from brewline.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    folded,
    unchanged,
)
from brewline.llm.queries import exact_copy_groups
from tests.comparison import assert_rows_equal
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    documents,
    sql_rows,
    with_conflicting_columns,
)

# Half of the rows have identical text, and the rest have that text as a prefix.
SKEWED_DOCUMENTS = [
    (n, "x" * 500 + ("" if n % 2 else str(n % 700))) for n in range(3000)
]


def expected_groups(rows, select_id):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    for text, ids in groups.items():
        keep_id = select_id(
            (candidate for candidate in ids if candidate is not None), default=None
        )
        digest = hashlib.sha256(text.encode()).hexdigest()
        for index, doc_id in enumerate(ids):
            yield doc_id, keep_id, len(ids), index == ids.index(keep_id), digest


def test_query_matches_sql_definition(spark, medium_dir):
    expected = sql_rows(load_sql_definition(exact_copy_groups), medium_dir)
    assert_rows_equal(exact_copy_groups(spark, medium_dir), expected)


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_DOCUMENTS, SKEWED_DOCUMENTS, []], ids=["odd", "crowded", "empty"]
)
@pytest.mark.parametrize(("keep", "choose"), [("smallest", min), ("largest", max)])
def test_duplicate_groups_match_python_reference(spark, rows, keep, choose):
    input_df = with_conflicting_columns(documents(spark, rows))
    expected = list(expected_groups(rows, choose))
    assert_rows_equal(find_exact_duplicates(input_df, keep), expected)

    deduped_df = drop_exact_duplicates(input_df, keep)
    assert deduped_df.dtypes == input_df.dtypes
    deduped_rows = deduped_df.collect()
    assert Counter(row.doc_id for row in deduped_rows) == Counter(
        r[0] for r in expected if r[3]
    )
    assert set(deduped_rows) <= set(input_df.collect())


def test_skewed_group_is_split_across_range_partitions(spark):
    marked_df = exact_dedup._sort_and_mark_runs(
        documents(spark, SKEWED_DOCUMENTS), "smallest", unchanged
    )
    sizes = [size for _, size in marked_df.groupBy("range").count().collect()]
    assert len(sizes) == 8 and max(sizes) < len(SKEWED_DOCUMENTS) / 4


def test_deduplicates_on_normalised_text_and_preserves_original(spark):
    input_df = documents(spark, [(1, " Iced TEA\n"), (2, "iced  tea"), (3, "icedtea")])
    deduped_df = drop_exact_duplicates(input_df, normalise=folded)
    assert_rows_equal(deduped_df, [(1, " Iced TEA\n"), (3, "icedtea")])
