import random
import re
from itertools import combinations

import pytest
import xxhash

from brewline.llm import simhash
from brewline.llm.queries import near_duplicate_components
from brewline.llm.simhash import drop_near_duplicates, find_near_duplicates
from brewline.session import materialize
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


def fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = (
        [words[n : n + 3] for n in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def brute_force_components(fingerprints, max_distance):
    pairs = combinations(set(fingerprints), 2)
    edges = (
        (src, dst)
        for src, dst in pairs
        if ((src ^ dst) % 2**64).bit_count() <= max_distance
    )
    return connected_components(fingerprints, edges)


@pytest.mark.parametrize(
    "rows", [None, EDGE_CASE_DOCUMENTS, []], ids=["stored", "odd", "empty"]
)
def test_components_match_brute_force(spark, small_dir, tmp_path, rows):
    data_dir = (
        small_dir if rows is None else write_corpus(tmp_path, {"documents": rows})
    )
    texts = stored(data_dir, "documents", "doc_id", "text")
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in texts]
    components = brute_force_components([bits for _, bits in fingerprints], 3)
    expected = []
    for doc_id, bits in fingerprints:
        ids = (
            other_id
            for other_id, other_bits in fingerprints
            if other_bits in components[bits] and other_id is not None
        )
        expected.append((doc_id, f"{bits:016x}", min(ids, default=None)))
    assert_rows_equal(near_duplicate_components(spark, data_dir), expected)


@pytest.mark.parametrize(
    "distance, bucket_limit", [(3, 4096), (3, 40), (1, 1), (4, 40), (0, 9)]
)
def test_similarity_edges_yield_same_components_as_brute_force(
    spark, distance, bucket_limit
):
    rng = random.Random(3)
    fingerprints = set()
    # Random walks that flip up to five bits per step. One leaves the low 32 bits fixed to skew a bucket.
    for mutable_bits, steps in [(range(32, 64), 150), *[(range(64), 8)] * 40]:
        bits = rng.getrandbits(64)
        for _ in range(steps):
            bits ^= sum(1 << bit for bit in rng.sample(mutable_bits, rng.randint(1, 5)))
            fingerprints.add(bits - 2**63)
    fingerprints_df = make_df(spark, zip(fingerprints), "fingerprint bigint")
    edges = simhash._find_similarity_edges(
        fingerprints_df, distance, bucket_limit
    ).collect()
    assert connected_components(fingerprints, edges) == brute_force_components(
        fingerprints, distance
    )


def explain_bucket_search(spark, capsys):
    cells_df = spark.range(100).selectExpr(
        "0 AS cell", "xxhash64(id) AS bits", "id AS fingerprint"
    )
    simhash._assign_buckets(materialize(cells_df), 64, 2).explain()
    return capsys.readouterr().out


def test_variants_use_sort_merge_join_despite_small_size_estimate(spark, capsys):
    assert "SortMergeJoin [variant" in explain_bucket_search(spark, capsys)


def test_bucket_assignment_does_not_broadcast_segments(spark, capsys):
    assert "Broadcast" not in explain_bucket_search(spark, capsys)


def test_component_labels_are_not_broadcast(spark, capsys):
    find_near_duplicates(documents(spark, [(1, prose(50, "only"))])).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_keeps_one_row_per_near_duplicate_group(spark):
    text = prose(3_000, "original")
    uppercased = re.sub("[a-z]", lambda match: match[0].upper(), text)
    near_duplicates = [
        (None, f"{text} a"),
        (30, f"{text} b"),
        (20, uppercased),
        (21, text),
    ]
    distinct_rows = [(20, prose(50, "same id")), (None, prose(50, "no id")), (1, None)]
    input_df = with_conflicting_columns(
        documents(spark, [*near_duplicates, *distinct_rows, (2, " ")])
    )
    deduped_df = drop_near_duplicates(input_df)
    assert deduped_df.columns == input_df.columns
    assert_rows_equal(
        deduped_df.select("doc_id", "text"), [near_duplicates[2], *distinct_rows]
    )


def test_deduplicates_repeated_rows(spark):
    text = prose(50, "repeated")
    other_text = prose(50, "other")
    expected = [(1, text, "a"), (None, None, "a"), (3, other_text, "c")]
    duplicates = [(1, text, "b"), (1, text, "a"), (2, text, "a"), (None, None, "a")] * 2
    input_df = make_df(
        spark, duplicates + expected, "doc_id bigint, text string, source string"
    )
    assert_rows_equal(
        drop_near_duplicates(with_conflicting_columns(input_df)).select(
            input_df.columns
        ),
        expected,
    )


def test_rejects_invalid_max_distance(spark):
    with pytest.raises(ValueError):
        find_near_duplicates(documents(spark, []), max_distance=64)
