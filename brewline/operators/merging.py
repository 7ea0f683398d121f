"""Schemaless merge of a pair's two JSON objects, preserving unknown fields.

The ``join_id`` is added to the drink first. Every nutrition field except the product name is then
copied over it. The merge is shallow, and nutrition takes precedence on conflicts, even when null.

A record may appear in many pairs, so its members are serialised once, before the join. Merging
then only concatenates strings, unless field names conflict.

A variant stores a number with an exponent or more than 38 digits as a double, which can lose
precision or overflow. Such numbers are encoded as marked strings and restored verbatim afterwards.
"""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_append,
    array_contains,
    array_except,
    array_intersect,
    col,
    concat,
    concat_ws,
    isnotnull,
    lit,
    map_filter,
    map_keys,
    parse_json,
    regexp_replace,
    regexp_substr,
    size,
    sort_array,
    to_json,
    when,
)

from brewline.functions.payloads import join_id

_EXCLUDED_FIELD_BY_SIDE = {"drink": "join_id", "nutrition": "product_name"}

_NUMBER_MARKER = uuid.uuid4().hex
_MAY_HAVE_WIDE_NUMBER = r"\d(?:[eE]|[\d.]{38})"
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NARROW_NUMBER = r"-?+[\d.]{1,38}+(?![\d.eE])"
_UP_TO_WIDE_NUMBER = rf'\G((?:{_STRING}|{_NARROW_NUMBER}|[^"\d-]++)*+)([\d.eE+-]++)'


def merge_inputs(side: str) -> list[Column]:
    """Derive field names and JSON text from ``members`` and ``payload`` for "drink" or "nutrition"."""
    excluded_fields = lit([_EXCLUDED_FIELD_BY_SIDE[side]])
    marked_json = regexp_replace(
        "payload", _UP_TO_WIDE_NUMBER, f'$1"{_NUMBER_MARKER}$2"'
    )
    members = when(
        isnotnull("members") & col("payload").rlike(_MAY_HAVE_WIDE_NUMBER),
        parse_json(marked_json).cast("map<string,variant>"),
    ).otherwise(col("members"))
    return [
        array_except(map_keys("members"), excluded_fields).alias(f"{side}_names"),
        _serialise_members_except(members, excluded_fields).alias(f"{side}_text"),
    ]


def with_merged_payload(pairs: DataFrame) -> DataFrame:
    """Add ``merged``, its ``field_count``, and ``overwritten``: the sorted conflicting field names.

    ``pairs`` must have the ``merge_inputs`` of both sides, ``product_name`` and ``pair_time``.
    """
    drink_fields = array_append("drink_names", "join_id")
    overwritten = sort_array(array_intersect(drink_fields, "nutrition_names"))
    num_conflicts = size("overwritten")

    drink_members = parse_json(_wrap_json_object(col("drink_text"))).cast(
        "map<string,variant>"
    )
    drink_fragment = when(num_conflicts == 0, col("drink_text")).otherwise(
        _serialise_members_except(drink_members, col("overwritten"))
    )
    join_id_json = to_json(
        join_id(col("product_name"), col("pair_time")).cast("variant")
    )
    join_id_fragment = when(
        ~array_contains("overwritten", "join_id"),
        concat(lit('"join_id":'), join_id_json),
    )
    merged = pairs.withColumn("overwritten", overwritten).withColumns(
        {
            "merged": _wrap_json_object(
                drink_fragment, join_id_fragment, col("nutrition_text")
            ),
            "field_count": size("drink_names")
            + 1
            + size("nutrition_names")
            - num_conflicts,
        }
    )
    merged_json = col("merged")
    unmarked_json = regexp_replace(merged_json, f'"{_NUMBER_MARKER}([^"]*)"', "$1")
    restored_json = when(merged_json.contains(_NUMBER_MARKER), unmarked_json).otherwise(
        merged_json
    )
    return merged.withColumn("merged", restored_json)


def _serialise_members_except(members: Column, names: Column) -> Column:
    """Serialise members not in ``names`` as JSON without the outer braces; null if none remain."""
    json_object = to_json(
        map_filter(members, lambda name, _: ~array_contains(names, name))
    )
    return regexp_substr(json_object, lit(r"(?s)(?<=\{).+(?=\})"))


def _wrap_json_object(*fragments: Column) -> Column:
    return concat(lit("{"), concat_ws(",", *fragments), lit("}"))
