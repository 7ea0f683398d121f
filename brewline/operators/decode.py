"""Decode raw payloads into typed columns, parsing each record once.

A payload is an *object* if its entire text is a single strict JSON object. Fields are extracted
only from objects. For duplicate keys, the last value is used.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    from_json,
    inline,
    is_variant_null,
    isnotnull,
    isnull,
    lit,
    try_parse_json,
    try_variant_get,
    variant_get,
    when,
    xxhash64,
)

from brewline.functions.barrier import pushdown_barrier
from brewline.functions.checks import ERROR_FIELD_TYPES, validation_error
from brewline.functions.payloads import read_field
from brewline.schemas import to_ddl
from brewline.session import ALLOW_DUPLICATE_KEYS_SETTING


def with_fields(records: DataFrame, *names: str) -> DataFrame:
    """Add ``is_object`` and a typed column per named field, null where it cannot be parsed."""
    return _select_with_barrier(records, _decode(records, names), "is_object", *names)


def with_required_fields(records: DataFrame, *names: str) -> DataFrame:
    """Like ``with_fields``, but report the first validation error in ``reason`` and ``field_name``.

    Both are null if the payload is an object and every named field can be parsed.
    """
    first_error = when(isnull("payload"), validation_error("null_payload"))
    first_error = first_error.when(~col("is_object"), validation_error("not_object"))
    for name in names:
        value = col("_values")[name]
        reason = (
            when(value.isNull(), "missing_field")
            .when(is_variant_null(value), "null_field")
            .otherwise("unreadable_field")
        )
        first_error = first_error.when(isnull(name), validation_error(reason, name))
    validated = (
        _decode(records, names)
        .withColumn("_fault", first_error)
        .select("*", "_fault.*")
    )
    return _select_with_barrier(
        records, validated, "is_object", *names, *ERROR_FIELD_TYPES
    )


def filter_valid_records(records: DataFrame, *names: str) -> DataFrame:
    """Keep objects in which every named field can be parsed, and add those fields as columns."""
    objects = with_fields(records, *names).filter("is_object").drop("is_object")
    return objects.dropna(subset=list(names)) if names else objects


def with_members(records: DataFrame, *names: str) -> DataFrame:
    """Like ``with_fields``, but also add ``members``, a variant map of all fields, known or not."""
    members = variant_get("_document", "$[0]", "map<string,variant>")
    decoded = _decode(records, names).withColumn("members", members)
    return _select_with_barrier(records, decoded, "is_object", *names, "members")


def unpack_payload(records: DataFrame, field_types: Mapping[str, str]) -> DataFrame:
    """Add payload fields as columns without validation, for payloads written by these jobs."""
    return records.select("*", inline(array(from_json("payload", to_ddl(field_types)))))


def _decode(records: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add typed fields, their raw ``_values``, and a ``_document`` array starting with the object.

    Spark's parser ignores trailing content after the first JSON value. To detect it, the payload is
    parsed as ``[payload, checksum]`` and accepted only if the second element equals the checksum.
    """
    # Spark reads this at execution time, so it must stay set on sessions not from build_session.
    records.sparkSession.conf.set(ALLOW_DUPLICATE_KEYS_SETTING, "true")
    payload = col("payload")
    checksum = xxhash64(payload)
    wrapped = concat(lit("["), payload, lit(","), checksum.cast("string"), lit("]"))
    starts_with_brace = payload.startswith("{") | payload.rlike(r"\A[ \t\r\n]++\{")
    checksum_matches = try_variant_get("_parsed", "$[1]", "bigint") == checksum
    fields_ddl = to_ddl(dict.fromkeys(names, "variant"))
    return (
        records.withColumn("_parsed", when(starts_with_brace, try_parse_json(wrapped)))
        .withColumn("_document", when(checksum_matches, col("_parsed")))
        .withColumn(
            "_values", variant_get("_document", "$[0]", f"struct<{fields_ddl}>")
        )
        .withColumns(
            {"is_object": isnotnull("_document")}
            | {name: read_field(col("_values")[name], name) for name in names}
        )
    )


def _select_with_barrier(
    records: DataFrame, decoded: DataFrame, *added_columns: str
) -> DataFrame:
    return decoded.select(*records.columns, pushdown_barrier(*added_columns))
