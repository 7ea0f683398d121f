import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from brewline.llm.chat_template import (
    CONTROL_STRINGS,
    format_turns,
    extract_loss_texts,
    parse_turns,
)
from brewline.llm.corpus import SCHEMAS, read_corpus
from brewline.llm.queries import conversation_digests
from brewline.llm.reply_trees import best_branches, format_best_branches
from tests.builders import make_df
from tests.comparison import assert_rows_equal
from tests.llm.samples import physical_plan, prose, stored, with_conflicting_columns

MESSAGE_SCHEMA = "tree_id bigint, message_id bigint, parent_id bigint, role string, text string, score double"


def expected_digests(turns):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in turns:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, rows in conversations.items():
        messages = [row[2:] for row in sorted(rows)]
        lines = "".join(f"{role}\n{text}\n" for role, text in messages)
        loss = "".join(text for role, text in messages if role == "assistant")
        lines_sha256, loss_sha256 = (
            hashlib.sha256(x.encode()).hexdigest() for x in (lines, loss)
        )
        yield conv_id, len(messages), lines_sha256, len(loss), loss_sha256


def compute_digests(turns_df):
    return conversation_digests(turns_df).drop("formatted_chars", "formatted")


def test_stored_conversations_round_trip_without_python_udfs(spark, small_dir):
    turns = stored(small_dir, "conversations", "conv_id", "turn", "role", "text")
    result_df = compute_digests(read_corpus(spark, small_dir, "conversations"))
    assert_rows_equal(result_df, expected_digests(turns))
    assert not [
        node
        for node in ("Python", "Arrow", "Pandas")
        if node in physical_plan(result_df)
    ]


def test_no_shuffle_after_numbering_turns(spark):
    # Synthetic turns.
    turns = [
        (conv, turn, "user", f"{conv} {turn}")
        for conv in range(50)
        for turn in range(2)
    ]
    result_df = compute_digests(make_df(spark, turns, SCHEMAS["conversations"]))
    plan = physical_plan(result_df)
    assert "Exchange" not in plan[: plan.index("Union")]
    assert_rows_equal(result_df, expected_digests(turns))


def test_preserves_edge_case_turns_in_deterministic_order(spark):
    # Synthetic turns with nulls, gaps, ties, a duplicate row, a very long text and a long thread.
    turns = [
        (1, 7, "assistant", None),
        (1, None, "user", "last"),
        (1, 2, None, "no role"),
        (1, 2, "tool", "tie"),
        (1, 2, "tool", "tie"),
        (None, 0, "assistant", prose(100_000, "long")),
        *((2, turn, ("user", "assistant")[turn % 2], f"é{turn}") for turn in range(37)),
    ]
    turns_df = with_conflicting_columns(make_df(spark, turns, SCHEMAS["conversations"]))
    assert_rows_equal(compute_digests(turns_df), expected_digests(turns))


def test_empty_input_returns_no_conversations(spark):
    assert compute_digests(make_df(spark, [], SCHEMAS["conversations"])).count() == 0


def test_control_strings_round_trip_without_injecting_turns(spark):
    rng = random.Random(0)
    fragments = [
        *CONTROL_STRINGS,
        *(token[1:] for token in CONTROL_STRINGS),
        *"<[\\\\$\n🙂a",
    ]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    turns = [
        (
            conv,
            position,
            rng.choice(["system", "user", "assistant", make_adversarial_text()]),
            make_adversarial_text(),
        )
        for conv in range(300)
        for position in range(4)
    ]
    turns_df = make_df(
        spark, turns, "conv bigint, position bigint, role string, text string"
    )
    text_col = col("formatted")
    round_trip_df = format_turns(turns_df, ["conv"]).select(
        "conv",
        text_col,
        parse_turns(text_col),
        extract_loss_texts(text_col, col("loss_spans")),
    )
    for conv, formatted, parsed, loss_texts in round_trip_df.collect():
        expected_turns = [turn[2:] for turn in turns[4 * conv : 4 * conv + 4]]
        assert list(map(tuple, parsed)) == expected_turns
        assert loss_texts == [
            text for role, text in expected_turns if role == "assistant"
        ]
        assert formatted.count("</s>") == len(loss_texts)


@pytest.mark.parametrize("per_tree", [1, 1000])
def test_best_branches_match_brute_force_traversal(spark, per_tree):
    rng = random.Random(1)
    messages, expected = [], []
    for tree_id, size in enumerate([1, 2, 9, 40, 150]):
        parents = [None, *(rng.randrange(max(0, n - 6), n) for n in range(1, size))]
        scores = [float(rng.randint(-2, 3)) for _ in parents]
        messages += [
            (tree_id, n, parents[n], "user", "", scores[n]) for n in range(size)
        ]
        paths = [[leaf] for leaf in set(range(size)) - set(parents)]
        for path in paths:
            while parents[path[0]] is not None:
                path.insert(0, parents[path[0]])
        ranked = sorted(
            (-sum(scores[n] for n in p) / len(p), -len(p), p[-1], p) for p in paths
        )
        for branch, (neg_score, _, leaf, path) in enumerate(ranked[:per_tree], start=1):
            expected += [
                (tree_id, branch, leaf, -neg_score, *step) for step in enumerate(path)
            ]
    assert_rows_equal(
        best_branches(make_df(spark, messages, MESSAGE_SCHEMA), per_tree), expected
    )


def test_handles_malformed_trees_deterministically(spark):
    # Synthetic messages: a duplicate ID, an orphan with a reply, a cycle and a self-reference.
    messages = [
        (1, 1, None, "user", "Q", None),
        (1, 2, 1, "assistant", "first try", 1.0),
        (1, 2, 1, "assistant", "second try", 5.0),
        (1, 3, 1, "assistant", "unrated", float("nan")),
        (2, 5, 4, "user", "orphan", 0.0),
        (2, 6, 5, "assistant", "A", 0.0),
        (3, 1, 2, "user", "circle", 9.0),
        (3, 2, 1, "user", "circle", 9.0),
        (3, 3, 2, "user", "into the circle", 9.0),
        (4, 1, 1, "user", "itself", 9.0),
        (None, None, None, None, None, None),
    ]
    formatted_df = format_best_branches(
        make_df(spark, messages, MESSAGE_SCHEMA), per_tree=2
    )
    assert_rows_equal(
        formatted_df.select("tree_id", "branch", "formatted"),
        [
            (1, 1, "<s>[INST]Q[/INST][ASST]second try</s>"),
            (1, 2, "<s>[INST]Q[/INST][ASST]unrated</s>"),
            (2, 1, "<s>[INST]orphan[/INST][ASST]A</s>"),
            (None, 1, "<s>[ROLE][/ROLE][/TURN]"),
        ],
    )
