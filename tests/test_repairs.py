"""Test payload repair for topic records. The malformed payloads are synthetic."""

import json

from brewline.conventions import DRINKS_TOPIC, PRODUCTS_TOPIC, dead_letter_topic
from brewline.plans.topics.repairs import (
    route_repaired_records,
    repair_payloads,
    repair_broken_payloads,
)
from brewline.sources.dataset import (
    INPUT_RECORDS,
    PRODUCT_RECORDS,
    PRODUCTS,
    read_table,
)
from tests.brute_force import parse_object, read_field
from tests.builders import record, records, read_stored_rows
from tests.comparison import assert_rows_equal


def collect_repaired_records(spark, rows):
    repaired_rows = repair_payloads(records(spark, rows)).collect()
    return [
        (row.rec_offset, row.repair, json.loads(row.payload)) for row in repaired_rows
    ]


def test_escapes_raw_names_and_unwraps_single_object_arrays(spark):
    names = ['The "Big" One', "back\\slash", "tab\there"]
    rows = [
        record(n, name, f'{{"product_name":"{name}"}}') for n, name in enumerate(names)
    ]
    rows.append(record(3, None, '[{"milk":1}]'))
    skipped_payloads = [
        None,
        "ping",
        "[{},{}]",
        '{"a":1,"b":2} x',
        rows[0]["payload"],
        '{"sound":1}',
    ]
    rows += [record(9, None, payload) for payload in skipped_payloads]
    expected = [(n, "escaped", {"product_name": name}) for n, name in enumerate(names)]
    assert_rows_equal(
        collect_repaired_records(spark, rows),
        [*expected, (3, "unwrapped", {"milk": 1})],
    )


def test_recovers_only_complete_fields_from_truncated_payloads(spark):
    fields = [("product_name", "Mocha"), ("milk", 5), ("calories", 250)]
    payload = json.dumps(dict(fields))
    rows = [record(end, "k", payload[:end]) for end in range(len(payload))]
    expected = [
        (end, "closed", dict(fields[: payload[:end].count(",")]))
        for end in range(payload.index(",") + 1, len(payload))
    ]
    assert_rows_equal(collect_repaired_records(spark, rows), expected)


def test_sample_data_repairs_do_not_introduce_new_values(spark, medium_dir):
    stored_records = {
        (row["topic"], row["rec_offset"]): row
        for row in read_stored_rows(medium_dir, *INPUT_RECORDS)
    }
    repaired_rows = repair_broken_payloads(spark, medium_dir).collect()
    assert {row.repair for row in repaired_rows} >= {"closed", "unwrapped"}
    for row in repaired_rows:
        source_topic = row.topic.removesuffix(dead_letter_topic(""))
        original_payload = stored_records.pop((source_topic, row.rec_offset))["payload"]
        if row.topic in (PRODUCTS_TOPIC, DRINKS_TOPIC):
            assert read_field(parse_object(row.payload), "calories") is not None
        assert (
            parse_object(original_payload) is None
            and parse_object(row.payload) is not None
        )
        assert row.repair == "escaped" or row.payload[:-1] in original_payload


def test_only_complete_repairs_are_routed_for_replay(spark):
    payloads = [
        '{"milk":1,"whip":0,"n',
        '{"milk":1,"whip":',
        '[{"milk":1}]',
        '[{"whip":0}]',
    ]
    repaired_df = repair_payloads(
        records(spark, [record(n, "k", text) for n, text in enumerate(payloads)])
    )
    routed_df = route_repaired_records(
        repaired_df, "t", required=["milk"], whole=["milk", "whip"]
    )
    dlq_topic = dead_letter_topic("t")
    expected = [
        (0, "t", None),
        (1, dlq_topic, "whip"),
        (2, "t", None),
        (3, dlq_topic, "milk"),
    ]
    assert_rows_equal(routed_df.select("rec_offset", "topic", "field_name"), expected)
