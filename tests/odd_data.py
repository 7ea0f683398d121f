"""Generate a small dataset in which nearly every row is an edge case.

All data is synthetic, and the malformed lines and payloads are intentional.
Cardinality is low so that ties, duplicates and exact boundary values are common.
"""

import json
from random import Random

from brewline.conventions import (
    BAND_TOPICS,
    DRINKS_TOPIC,
    JOINED_TOPIC,
    MILK_TOPICS,
    NUTRITION_TOPIC,
    PRODUCTS_TOPIC,
    TOTAL_TOPICS,
)
from brewline.schemas import (
    DRINK_FIELDS,
    NUTRIENT_FIELDS,
    PRODUCT_FIELDS,
    PRODUCT_TYPES,
)
from brewline.sources import dataset
from tests.builders import HEADER, START, record

SKEWED_NAME = "Latte"
NAMES = [
    *(
        "latte",
        "Latte ",
        " LATTE",
        "Late",
        "Matte",
        "Flat  White",
        "flat white",
        "Iced_Tea_2",
    ),
    *("", " ", "null", 'The "Big", one', "back\\slash", "tab\there", "Café", "Café"),
    *("\U0001f375", "\U0001f376", "Ａ", "\U0001f375" * 255, "x" * 256),
]
SIZES = ["tall", "tall", "tall", "short", "Tall", "", "s" * 51]
TYPICAL_NUMBERS = {
    "milk": [0, 0, 5, 1, 4],
    "whip": [0, 0, 1],
    "calories": [90, 199, 200, 201, 320],
}
EDGE_CASE_INTEGERS = [None, -1, 0, 9, 2**31 - 1, -(2**31)]
EDGE_CASE_DOUBLES = [
    None,
    -1.0,
    -0.0,
    4000.0,
    float("nan"),
    float("inf"),
    float("-inf"),
]
EDGE_CASE_CSV_NUMBERS = [
    *(
        "",
        " 5",
        "5 ",
        "+5",
        "-0",
        "007",
        "1.5",
        ".5",
        "5.",
        "1e2",
        "1e999",
        "2147483648",
    ),
    *("NaN", "Infinity", "0x10", "1d", "٥", "5\t", '"5"', "trace"),
]
EDGE_CASE_JSON_VALUES = [
    *(
        "null",
        "true",
        "false",
        '"250"',
        '"+5"',
        '" 250"',
        '"2.5"',
        '""',
        '"NaN"',
        '"\\u0035"',
    ),
    *(
        "200.9",
        "-0.5",
        "2.5e2",
        "2147483647.5",
        "2147483648",
        "-2147483648",
        "1e30",
        "2000000000",
    ),
    *("[5]", '{"code":5,"code":6}', '"line\\nbreak"'),
]
EDGE_CASE_JOIN_IDS = [
    "_5",
    "A_B_7",
    "A_7",
    "A_007",
    "A_",
    "7",
    "A_-7",
    "A_7 ",
    "A_99999999999999999999",
]
EDGE_CASE_TOTALS = [
    None,
    "",
    "x",
    "+5",
    " 5",
    "-7",
    "0",
    "5",
    "5",
    "40",
    "9" * 18,
    "9" * 19,
    "6\n",
]
GAPS_IN_SECONDS = [0, 0, 0.001, 1, 60, 299.999, 300, 300.001, 600, 600.001, 3600, 86400]


def generate_edge_case_tables(
    seed: int = 0, num_rows: int = 300
) -> dict[str, list[dict]]:
    """Generate rows for every stored table, keyed by table name."""
    rng = Random(seed)
    result_records = [
        row
        for topic in (*MILK_TOPICS.values(), *BAND_TOPICS, *TOTAL_TOPICS, "unheard of")
        for row in _generate_topic_records(rng, topic, DRINK_FIELDS, num_rows // 10)
    ]
    return {
        dataset.CSV_LINES: _generate_lines(rng, num_rows),
        dataset.PRODUCTS: _generate_products(rng, num_rows),
        dataset.PRODUCT_RECORDS: _generate_topic_records(
            rng, PRODUCTS_TOPIC, PRODUCT_FIELDS, num_rows
        ),
        dataset.DRINKS: _generate_topic_records(
            rng, DRINKS_TOPIC, DRINK_FIELDS, 2 * num_rows
        ),
        dataset.NUTRITION: _generate_topic_records(
            rng, NUTRITION_TOPIC, ("product_name", *NUTRIENT_FIELDS), num_rows
        ),
        dataset.RESULT_RECORDS: result_records
        + _generate_topic_records(
            rng, JOINED_TOPIC, ("product_name", "join_id"), num_rows
        ),
        dataset.POSITIONS: _generate_commits(rng),
    }


def _value(rng: Random, field: str) -> object:
    if field == "product_name":
        return SKEWED_NAME if rng.random() < 0.4 else rng.choice(NAMES)
    if field in ("size", "join_id"):
        return rng.choice(SIZES if field == "size" else EDGE_CASE_JOIN_IDS)
    if PRODUCT_TYPES.get(field) == "double":
        return rng.choice([1.5, 1.5, 1.5, 2.0, 12.25])
    return rng.choice(TYPICAL_NUMBERS.get(field, [100, 100, 100, 110, 120, 350]))


def _generate_products(rng: Random, num_rows: int) -> list[dict]:
    edge_cases = {
        "string": [None],
        "int": EDGE_CASE_INTEGERS,
        "double": EDGE_CASE_DOUBLES,
    }
    return [
        {"id": product_id}
        | {
            field: (
                rng.choice(edge_cases[dtype])
                if rng.random() < 0.05
                else _value(rng, field)
            )
            for field, dtype in PRODUCT_TYPES.items()
        }
        for product_id in [*rng.sample(range(-20, 5 * num_rows), num_rows), 2**60]
    ]


def _generate_lines(rng: Random, num_rows: int) -> list[dict]:
    """Generate interleaved lines from CSV files whose names do not sort in arrival order."""
    lines_by_file = {
        "z.csv": ["﻿" + HEADER],
        "a b.csv": ["wrong"],
        "clean.csv": [HEADER],
    }
    lines_by_file["only header.csv"] = [HEADER]
    arrival_order = list(lines_by_file)
    for _ in range(num_rows):
        name = rng.choice(["z.csv", "a b.csv", "clean.csv"])
        lines_by_file[name].append(_generate_line(rng, is_clean=name == "clean.csv"))
        arrival_order.append(name)
    numbered_lines = {
        name: enumerate(lines, start=1) for name, lines in lines_by_file.items()
    }
    return [
        dict(
            zip(("line_no", "line_text"), next(numbered_lines[name])),
            line_id=3 * index,
            file_name=name,
        )
        for index, name in enumerate(arrival_order)
    ]


def _generate_line(rng: Random, is_clean: bool) -> str | None:
    fields = [str(_value(rng, field)) for field in PRODUCT_FIELDS]
    if is_clean:
        fields[:2] = [text[:40] for text in fields[:2]]
    fields = [
        (
            '"' + text.replace('"', '""') + '"'
            if "," in text or rng.random() < 0.1
            else text
        )
        for text in fields
    ]
    if is_clean:
        return ",".join(fields)
    if rng.random() < 0.4:
        fields[rng.randrange(2, len(fields))] = rng.choice(EDGE_CASE_CSV_NUMBERS)
    line = ",".join(fields)
    truncated = ",".join(fields[:-1])
    edge_case_lines = [
        None,
        "",
        HEADER,
        truncated,
        f"{truncated},",
        f'{truncated},"5',
        f'{line},"more, text',
        '"x,1,2',
    ]
    return rng.choice(edge_case_lines) if rng.random() < 0.25 else line


def _generate_topic_records(
    rng: Random, topic: str, fields: tuple[str, ...], num_rows: int
) -> list[dict]:
    rows: list[dict] = []
    for index, offset in enumerate(sorted(rng.sample(range(-50, 5000), num_rows))):
        if rows and rng.random() < 0.08:
            rows.append(rng.choice(rows[-20:]) | {"rec_offset": offset})
            continue
        product_name = _value(rng, "product_name")
        key = (
            product_name
            if rng.random() < 0.85
            else rng.choice([None, "two\r\nlines", *NAMES[:8]])
        )
        payload = (
            rng.choice(EDGE_CASE_TOTALS)
            if topic in TOTAL_TOPICS
            else _payload(rng, product_name, fields)
        )
        event_seconds = (
            13 * 3600 + 300 * (index * 24 // num_rows) - rng.choice(GAPS_IN_SECONDS)
        )
        rows.append(record(offset, key, payload, event_seconds, topic))
    rng.shuffle(rows)
    return rows


def _payload(rng: Random, product_name: str, fields: tuple[str, ...]) -> str | None:
    members = [
        (
            field,
            json.dumps(product_name if field == "product_name" else _value(rng, field)),
        )
        for field in fields
        if rng.random() > 0.02
    ]
    while rng.random() < 0.3:
        field = rng.choice(
            [*fields, "calories", "size", "join_id", "Milk", "", "a.b", "é"]
        )
        members.append((field, rng.choice(EDGE_CASE_JSON_VALUES)))
    body = ",".join(f"{json.dumps(field)}:{token}" for field, token in members)
    payload = f"{{{body}}}"
    edge_case_payloads = [
        *(
            None,
            None,
            None,
            "",
            "null",
            "5",
            '"text"',
            "{}",
            f"[{payload}]",
            f" \n{payload}\t",
        ),
        *(
            payload[:-1],
            f"{payload}}}",
            f"{payload} x",
            f"{payload},{payload}",
            f"{payload},1]",
            f"{{{body},}}",
        ),
        *(
            f"﻿{payload}",
            payload.replace('"', "'"),
            f'{{{body},"x":NaN}}',
            f'{{{body},"x":"a\tb"}}',
        ),
    ]
    return rng.choice(edge_case_payloads) if rng.random() < 0.2 else payload


def _generate_commits(rng: Random) -> list[dict]:
    subscriptions = [
        ("input_export", DRINKS_TOPIC),
        ("joined_counter", JOINED_TOPIC),
        ("other", DRINKS_TOPIC),
        ("other", "gone"),
    ]
    return [
        dict(
            commit_id=commit_id,
            consumer=consumer,
            topic=topic,
            next_offset=rng.randrange(5000),
            commit_time=START,
        )
        for commit_id, (consumer, topic) in enumerate(subscriptions * 4)
    ]
