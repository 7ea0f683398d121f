"""Pure-Python reference implementations of payload parsing and joins, to verify the Spark jobs."""

import json
import math
import re
from collections.abc import Iterator
from datetime import timedelta
from typing import NamedTuple

from brewline.schemas import PAYLOAD_TYPES


class Pair(NamedTuple):
    """A joined drink and nutrition pair, ordered the same way the Spark jobs rank pairs."""

    time_ms: int
    drink_offset: int
    nutrition_offset: int
    merged: dict
    overwritten: list[str]


def sent_ms(record: dict) -> int:
    return int(record["rec_time"].timestamp() * 1000 + 0.5)


def parse_object(payload: str | None) -> dict | None:
    """Parse the payload as a single strict JSON object, or return None if it isn't one."""
    try:
        parsed = json.loads(payload or "", parse_constant=int)
    except ValueError:
        return None
    return parsed if isinstance(parsed, dict) else None


def read_field(fields: dict | None, name: str) -> object:
    """Return a field cast to its declared type, or None if it is missing or invalid."""
    value = (fields or {}).get(name)
    dtype = PAYLOAD_TYPES[name]
    if dtype == "string":
        return value if isinstance(value, str) else None
    pattern = (
        r"[+-]?\d+" if dtype == "int" else r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"
    )
    if isinstance(value, str) and re.fullmatch(pattern, value, re.ASCII):
        value = float(value)
    if type(value) not in (int, float) or not math.isfinite(value):
        return None
    if dtype == "double":
        return float(value)
    return int(value) if -(2**31) <= int(value) < 2**31 else None


def near(drink: dict, nutrition: dict) -> bool:
    """Return whether two records share a non-null join key and are at most five minutes apart."""
    same_key = drink["rec_key"] is not None and drink["rec_key"] == nutrition["rec_key"]
    return same_key and abs(drink["rec_time"] - nutrition["rec_time"]) <= timedelta(
        minutes=5
    )


def merged_pairs(drinks: list[dict], nutrition: list[dict]) -> Iterator[Pair]:
    """Yield every match between a drink with a product name and a parseable nutrition record."""
    for drink in drinks:
        drink_fields = parse_object(drink["payload"])
        if (name := read_field(drink_fields, "product_name")) is None:
            continue
        for candidate in nutrition:
            if (
                near(drink, candidate)
                and (right := parse_object(candidate["payload"])) is not None
            ):
                right.pop("product_name", None)
                time_ms = max(sent_ms(drink), sent_ms(candidate))
                left = drink_fields | {"join_id": f"{name}_{time_ms}"}
                offsets = drink["rec_offset"], candidate["rec_offset"]
                yield Pair(
                    time_ms, *offsets, left | right, sorted(left.keys() & right.keys())
                )


def latest_merged_pairs(drinks: list[dict], nutrition: list[dict]) -> list[Pair]:
    """Return the latest pair for each product, considering only drinks with valid calories."""
    valid_drinks = [
        row
        for row in drinks
        if read_field(parse_object(row["payload"]), "calories") is not None
    ]
    sorted_pairs = sorted(merged_pairs(valid_drinks, nutrition))
    return list({pair.merged["product_name"]: pair for pair in sorted_pairs}.values())
