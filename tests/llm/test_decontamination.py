import random
import re
from itertools import combinations

import pytest

from brewline.llm.decontamination import (
    OverlapConfig,
    drop_contaminated,
    find_contamination,
)
from brewline.llm.queries import benchmark_contamination
from tests.builders import make_df
from tests.comparison import assert_rows_equal
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    documents,
    prose,
    stored,
    with_conflicting_columns,
)


def benchmark(spark, items):
    return make_df(spark, items, "item_id bigint, text string")


def flagged(spark, texts, items):
    input_df = documents(spark, enumerate(texts))
    result_df = find_contamination(input_df, benchmark(spark, enumerate(items)))
    return [row.contaminated for row in result_df.orderBy("doc_id").collect()]


def test_query_flags_exactly_the_documents_with_ngram_overlap(spark, medium_dir):
    def extract_ngrams(text):
        words = re.findall(r"\w+", text.lower())
        return set(zip(*(words[offset:] for offset in range(13))))

    benchmark_ngrams = set().union(
        *(extract_ngrams(text) for (text,) in stored(medium_dir, "benchmark", "text"))
    )
    texts = stored(medium_dir, "documents", "doc_id", "text")
    expected = [
        (doc_id, not benchmark_ngrams.isdisjoint(extract_ngrams(text)))
        for doc_id, text in texts
    ]
    assert any(contaminated for _, contaminated in expected)
    result_df = benchmark_contamination(spark, medium_dir)
    assert_rows_equal(result_df.select("doc_id", "contaminated"), expected)


def test_match_allows_at_most_two_substitutions_at_any_position(spark):
    words = [f"w{position}" for position in range(13)]
    substitutions = [
        positions for count in range(4) for positions in combinations(range(13), count)
    ]
    texts = [
        " ".join(
            "other" if position in positions else word
            for position, word in enumerate(words)
        )
        for positions in substitutions
    ]
    assert flagged(spark, texts, [" ".join(words)]) == [
        len(positions) <= 2 for positions in substitutions
    ]


@pytest.mark.parametrize(
    "overlap",
    [OverlapConfig(), OverlapConfig(10, 3, 5), OverlapConfig(6, 0, 6)],
    ids=str,
)
def test_spans_match_brute_force(spark, overlap):
    rng = random.Random(2)
    texts = [rng.choices("abc", k=rng.randint(0, 60)) for _ in range(60)]
    items = [rng.choices("abc", k=size) for size in (3, 8, 11, 13, 30, 45)]
    result_rows = find_contamination(
        documents(spark, enumerate(map(" ".join, texts))),
        benchmark(spark, enumerate(map(" ".join, items))),
        overlap,
    ).collect()
    assert any(row.contaminated for row in result_rows)
    for row in result_rows:
        text, covered = texts[row.doc_id], set()
        for item in (item for item in items if len(item) >= overlap.shortest_item):
            size = min(len(item), overlap.window)
            for start in range(len(text) - size + 1):
                for item_start in range(len(item) - size + 1):
                    pairs = zip(text[start : start + size], item[item_start:])
                    if sum(a != b for a, b in pairs) <= overlap.substitutions_in(size):
                        covered.update(range(start, start + size))
        assert [n for span in row.spans for n in range(span.start, span.end)] == sorted(
            covered
        )
        assert row.overlap_tokens == len(covered)


def test_match_ignores_case_punctuation_and_unicode_form(spark):
    item = prose(20, "item")
    cjk_item = "一二三四五六七八九十百千万円"
    reformatted = item.upper().replace("É", "É").replace(" ", " -\n(")
    halves = [" ".join(item.split()[:10]), " ".join(item.split()[10:])]
    texts = [reformatted, f"引用「{cjk_item}」", *halves]
    assert flagged(spark, texts, [item, cjk_item]) == [True, True, False, False]


def test_edge_case_rows_are_evaluated_independently(spark):
    item = prose(20, "item")
    contaminated_rows = [
        (5, item),
        (None, item),
        (11, f"{prose(150_000, 'before')} {item}"),
    ]
    input_df = with_conflicting_columns(
        documents(spark, EDGE_CASE_DOCUMENTS + contaminated_rows)
    )
    edge_case_items = [(None, item), (1, None), (2, ""), (3, "x")] * 2
    benchmark_df = with_conflicting_columns(benchmark(spark, edge_case_items))

    clean_df = drop_contaminated(input_df, benchmark_df)
    assert clean_df.columns == input_df.columns
    assert_rows_equal(clean_df.select("doc_id", "text"), EDGE_CASE_DOCUMENTS)
    expected = [(doc_id, 0) for doc_id, _ in EDGE_CASE_DOCUMENTS] + [
        (doc_id, 20) for doc_id, _ in contaminated_rows
    ]
    assert_rows_equal(
        find_contamination(input_df, benchmark_df).select("doc_id", "overlap_tokens"),
        expected,
    )


def test_shared_template_is_detected_without_join_explosion(spark):
    # Half of the documents are duplicates. A naive join on windows would produce over a billion pairs.
    template, num_rows = prose(12, "template"), 20_000
    benchmark_df = benchmark(
        spark, [(n, f"{template} answer{n}") for n in range(num_rows)]
    )
    input_df = documents(
        spark, [(n, f"{template} other{n * (n % 2)}") for n in range(num_rows)]
    )
    (row,) = (
        find_contamination(input_df, benchmark_df).groupBy("spans").count().collect()
    )
    assert tuple(row) == ([(0, 13, 0)], num_rows)


def test_item_ids_match_brute_force_with_skewed_seeds(spark):
    rng = random.Random(5)

    def fill_template(blanks):
        return [
            f"v{rng.randrange(12)}" if position in blanks else f"w{position}"
            for position in range(13)
        ]

    def find_min_matching_item_id(text):
        distances = (sum(a != b for a, b in zip(text, item)) for item in items)
        return next((n for n, distance in enumerate(distances) if distance <= 2), None)

    items = [fill_template({0, 1, 4, 5}) for _ in range(300)]
    texts = [
        fill_template({0, 1, 4, 5, *rng.sample(range(13), n % 4)}) for n in range(400)
    ]
    expected = list(enumerate(map(find_min_matching_item_id, texts)))
    assert 50 < sum(item_id is None for _, item_id in expected) < 350
    result_df = find_contamination(
        documents(spark, enumerate(map(" ".join, texts))),
        benchmark(spark, enumerate(map(" ".join, items))),
    )
    assert_rows_equal(result_df.selectExpr("doc_id", "get(spans, 0).item_id"), expected)


def test_empty_inputs_report_no_contamination(spark):
    assert flagged(spark, [prose(20, 0)], []) == [False]
    assert flagged(spark, [], [prose(20, 0)]) == []
