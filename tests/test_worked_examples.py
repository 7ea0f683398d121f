"""Test query ties and boundary cases on small synthetic inputs with hand-calculated results."""

import pytest

from brewline.conventions import COUNT_TOPIC, JOINED_TOPIC, SUM_TOPIC
from brewline.queries import all_queries
from brewline.sources.dataset import (
    DRINKS,
    NUTRITION,
    POSITIONS,
    PRODUCTS,
    RESULT_RECORDS,
)
from tests.builders import START, drink, make_product, record, write_data_folder
from tests.comparison import assert_rows_equal
from tests.concurrency import started_ahead


def at(seconds):
    """Return ``START`` plus ``seconds`` in epoch microseconds, the format used in results."""
    return round((START.timestamp() + seconds) * 1000) * 1000


def make_sequential_records(*rows, topic="test"):
    """Build records from ``(key, payload, seconds)`` tuples with sequential offsets from 1."""
    return [
        record(offset, *row, topic=topic) for offset, row in enumerate(rows, start=1)
    ]


def joined(product_name, join_id):
    return drink(product_name=product_name, join_id=join_id)


EXAMPLES = {
    "totals_setbacks": (
        {
            RESULT_RECORDS: [
                *make_sequential_records(
                    *(
                        ("total", text, 0)
                        for text in ("5", "5", "4.0", "4", "-9", "-10")
                    ),
                    topic=SUM_TOPIC,
                ),
                *make_sequential_records(
                    (None, "7", 1), (None, "-1", 0), topic=COUNT_TOPIC
                ),
            ]
        },
        [
            (SUM_TOPIC, 4, 2, 5, 4, "reset"),
            (SUM_TOPIC, 5, 4, 4, -9, "overflow"),
            (SUM_TOPIC, 6, 5, -9, -10, "reset"),
            (COUNT_TOPIC, 2, 1, 7, -1, "replay"),
        ],
    ),
    "consumer_lag": (
        {
            DRINKS: make_sequential_records(
                ("k", "", 0), ("k", None, 9), ("k", "", 5), ("k", "", 7), topic="t"
            ),
            POSITIONS: [(2, "a", "t", 2), (1, "a", "t", 4), (3, "a", "gone", 0)],
        },
        [("a", "t", 2, 3, at(5), 2), ("a", "gone", 0, 0, None, 0)],
    ),
    "drink_version_history": (
        {
            DRINKS: make_sequential_records(
                ("k", drink(calories=2), 5),
                ("k", drink(calories=1), 5),
                ("k", drink(calories="1"), 0),
                (None, drink(calories=1.9), 1),
                ("k", None, 2),
            )
        },
        [
            ("Latte", "tall", 1, 0, 1, 350, 1, at(0), at(5), 2),
            ("Latte", "tall", 1, 0, 2, 350, 2, at(5), at(5), 1),
            ("Latte", "tall", 1, 0, 3, 350, 1, at(5), None, 1),
        ],
    ),
    # Both groups have median 100 and MAD 1, so 106 is at the threshold and 93 is an outlier.
    "nutrition_outliers": (
        {
            PRODUCTS: [
                *(
                    make_product(n, calories=kcal)
                    for n, kcal in enumerate([99, 100, 100, 101, 106])
                ),
                *(
                    make_product(10 + n, size=None, calories=kcal)
                    for n, kcal in enumerate([93, 99, 100, 100, 101])
                ),
            ]
        },
        [(10, "calories", 93, 100.0, 1.0)],
    ),
    "milk_swap_calories": (
        {
            PRODUCTS: [
                make_product(1, milk=0, calories=999),
                make_product(2, milk=0, calories=200),
                make_product(3, milk=5, calories=201),
                make_product(4, milk=0, calories=190, size="short"),
                make_product(5, milk=5, calories=200, size="short"),
                make_product(6, milk=6, calories=0),
            ]
        },
        [(0, 5, 2, 5.5, 5.5, 1)],
    ),
    "nutrition_as_of_drink": (
        {
            DRINKS: make_sequential_records(
                *(("k", "", seconds) for seconds in (-0.001, 0, 9, 10)), ("k", None, 1)
            ),
            NUTRITION: make_sequential_records(
                ("k", '{"sugar_g":1,"caffeine_mg":5}', 0),
                ("k", '{"sugar_g":2}', 0),
                ("k", "{cut", 5),
                ("k", None, 10),
            ),
        },
        [
            (1, "k", None, None, None, None, None),
            (2, "k", 2, 0, None, 2.0, None),
            (3, "k", 2, 9000, None, 2.0, None),
            (4, "k", None, None, None, None, None),
        ],
    ),
    "unmatched_records": (
        {
            DRINKS: make_sequential_records(
                ("a", "", 0), ("b", "", 0), ("c", "", 0), (None, None, 0)
            ),
            NUTRITION: make_sequential_records(
                ("a", "", 300), ("b", "", -300.001), ("c", None, 0)
            ),
        },
        [
            (DRINKS, 2, "b", "outside_window", 300_001),
            (DRINKS, 3, "c", "unknown_key", None),
            (DRINKS, 4, None, "null_key", None),
            (NUTRITION, 2, "b", "outside_window", 300_001),
            (NUTRITION, 3, "c", "null_payload", None),
        ],
    ),
    "compact_joined_changelog": (
        {
            RESULT_RECORDS: make_sequential_records(
                *(
                    ("k", joined("A_1", join_id), 0)
                    for join_id in ("A_1_10", "A_1_10", "A_1_9", "A_1_x")
                ),
                *(("k", joined("B", join_id), 0) for join_id in (None, f"B_{2**63}")),
                topic=JOINED_TOPIC,
            )
        },
        [
            ("A_1", 2, 10, joined("A_1", "A_1_10"), 4),
            ("B", 5, None, joined("B", None), 2),
        ],
    ),
    "late_records": (
        {
            DRINKS: make_sequential_records(
                (None, None, 1000), ("edge", "", 400), ("late", "", 399.999)
            ),
            NUTRITION: make_sequential_records(("first", "", 0)),
        },
        [(DRINKS, 3, "late", at(399.999), at(1000), 600_001)],
    ),
    "audit_routed_records": (
        {
            RESULT_RECORDS: [
                *make_sequential_records(
                    ("k", drink(milk=0, calories=201), 0),
                    ("k", drink(milk=0, calories=200), 0),
                    ("k", drink(milk=5, calories=201), 0),
                    topic="no_milk_drinks",
                ),
                *make_sequential_records(
                    *(("k", drink(calories=kcal), 0) for kcal in (199, 200, True)),
                    topic="low-calorie-drinks",
                ),
            ]
        },
        [
            ("no_milk_drinks", 2, "k", 0, 200, "none"),
            ("no_milk_drinks", 3, "k", 5, 201, "coconut_milk_drinks"),
            ("low-calorie-drinks", 2, "k", 1, 200, "high-calorie-drinks"),
            ("low-calorie-drinks", 3, "k", 1, None, "unreadable"),
        ],
    ),
    "topic_peak_load": (
        {
            DRINKS: make_sequential_records(
                ("k", "é", 0), ("k", None, 30), ("k", "long", 30.001), ("k", "x", 600)
            )
        },
        [
            ("test", START.date(), 30, 2, at(30), 4),
            ("test", START.date(), 600, 4, at(600), 7),
        ],
    ),
}


@pytest.fixture(scope="module")
def checks(request, spark, tmp_path_factory):
    data_dirs = {name: tmp_path_factory.mktemp(name) for name in EXAMPLES}
    queries = all_queries()

    def check_example(case):
        tables, expected = EXAMPLES[case]
        assert_rows_equal(
            queries[case](spark, write_data_folder(data_dirs[case], tables)), expected
        )

    with started_ahead(request, check_example) as futures:
        yield futures


@pytest.mark.parametrize("case", EXAMPLES)
def test_query_matches_expected_result(checks, case):
    checks[case].result()
