"""Schemas for products, topic records, CSV lines and consumer offsets."""

from collections.abc import Mapping

# The 15 product fields and their types, in CSV column order.
DRINK_TYPES = {
    "product_name": "string",
    "size": "string",
    "milk": "int",
    "whip": "int",
    "serv_size_m_l": "int",
    "calories": "int",
}
NUTRIENT_TYPES = {
    "total_fat_g": "double",
    "saturated_fat_g": "double",
    "trans_fat_g": "double",
    "cholesterol_mg": "int",
    "sodium_mg": "int",
    "total_carbs_g": "double",
    "fiber_g": "double",
    "sugar_g": "double",
    "caffeine_mg": "int",
}
PRODUCT_TYPES = DRINK_TYPES | NUTRIENT_TYPES

# Maximum string lengths, in characters, that the product table accepts.
TEXT_LIMITS = {"product_name": 255, "size": 50}

DRINK_FIELDS = tuple(DRINK_TYPES)
NUTRIENT_FIELDS = tuple(NUTRIENT_TYPES)
PRODUCT_FIELDS = tuple(PRODUCT_TYPES)
DOUBLE_FIELDS = tuple(
    name for name, dtype in PRODUCT_TYPES.items() if dtype == "double"
)

# The variant fields identify an orderable product configuration; all other fields are measures.
VARIANT_FIELDS = ("product_name", "size", "milk", "whip")
MEASURE_FIELDS = tuple(name for name in PRODUCT_FIELDS if name not in VARIANT_FIELDS)

# All fields that jobs extract from payloads by name.
PAYLOAD_TYPES = PRODUCT_TYPES | {"join_id": "string"}

RECORD_TYPES = {
    "rec_offset": "bigint",
    "topic": "string",
    "rec_key": "string",
    "payload": "string",
    "rec_time": "timestamp",
}
RECORD_FIELDS = tuple(RECORD_TYPES)


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Format column names and types as a Spark DDL schema string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in column_types.items())


PRODUCT_SCHEMA = to_ddl({"id": "bigint"} | PRODUCT_TYPES)
RECORD_SCHEMA = to_ddl(RECORD_TYPES)
LINE_SCHEMA = "line_id bigint, file_name string, line_no bigint, line_text string"
POSITION_SCHEMA = "commit_id bigint, consumer string, topic string, next_offset bigint, commit_time timestamp"
