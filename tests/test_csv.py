"""Test reading, validating and loading CSV deliveries. The invalid lines are synthetic."""

import csv
import gzip
import io
import json
from random import Random

import pytest
from brewline.schemas import PRODUCT_SCHEMA
from brewline.sources.delivery import read_delivery
from brewline.sources.tables import Table
from tests.builders import products, settings
from tests.comparison import assert_rows_equal


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "products"), PRODUCT_SCHEMA)


def names_by_id(table):
    return dict(table.read().select("id", "product_name").collect())


def test_lines_are_numbered_across_splits_and_files(spark, tmp_path):
    input_dir = tmp_path / "new delivery"
    (input_dir / "inner").mkdir(parents=True)
    files = {
        "a b+%20é.csv": [f"long {i}" for i in range(3000)],
        "b.csv": ["head", "", "inner", "last"],
        "inner/c.csv.gz": ["head", "packed"],
    }
    for (name, lines), line_end in zip(files.items(), ["\r", "\r\n", "\n"]):
        data = ("﻿" + line_end.join(lines)).encode()
        (input_dir / name).write_bytes(
            gzip.compress(data) if name.endswith(".gz") else data
        )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        actual_df = read_delivery(spark, str(input_dir))
    ordered_lines = [
        (name, *entry) for name, lines in files.items() for entry in enumerate(lines, 1)
    ]
    expected = [(line_id, *entry) for line_id, entry in enumerate(ordered_lines, 1)]
    assert_rows_equal(actual_df.drop("split"), expected)
