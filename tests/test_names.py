"""Test typo detection, alias grouping and rename chain resolution."""

from itertools import combinations, product
from random import Random

from brewline.operators.graphs import resolve_chains, connected_components
from brewline.operators.typos import find_one_edit_pairs
from tests.builders import make_df
from tests.comparison import assert_rows_equal


def one_edit_apart(first, second):
    if len(first) == len(second):
        return sum(a != b for a, b in zip(first, second)) == 1
    shorter, longer = sorted([first, second], key=len)
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def test_one_edit_pairs_match_brute_force(spark):
    names = sorted(
        "".join(chars)
        for length in (1, 2, 3, 4)
        for chars in product("a \U0001f375", repeat=length)
    )
    pairs_df = find_one_edit_pairs(
        make_df(spark, [(name,) for name in [*names, "", None]], "name string"), "name"
    )
    expected = [pair for pair in combinations(names, 2) if one_edit_apart(*pair)]
    assert_rows_equal(pairs_df.select("a.name", "b.name"), expected)


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    chain = [f"chain {n:03d}" for n in Random(0).sample(range(300), 300)]
    spokes = [f"spoke {n:03d}" for n in range(200)]
    edges = [*zip(chain, chain[1:]), *(("the hub", spoke) for spoke in spokes)]
    edges += [("x", "y"), ("y", "z"), ("z", "x"), ("y", "x")]
    components = [chain, [*spokes, "the hub"], ["x", "y", "z"]]
    expected = [
        (name, min(component)) for component in components for name in component
    ]
    assert_rows_equal(
        connected_components(make_df(spark, edges, "a string, b string")), expected
    )


def test_chains_resolve_unless_they_reach_a_cycle(spark):
    chain = [(f"n{n}", f"n{n + 1}") for n in range(70)]
    unresolvable = [
        ("a", "b"),
        ("b", "c"),
        ("c", "a"),
        ("tail", "a"),
        ("p", "q"),
        ("q", "p"),
    ]
    expected = [(f"n{n}", "n70", 70 - n) for n in range(70)]
    expected += [(name, None, None) for name, _ in unresolvable]
    assert_rows_equal(
        resolve_chains(
            make_df(spark, chain + unresolvable, "name string, next string")
        ),
        expected,
    )
