"""Format topic records as human-readable text lines."""

from pyspark.sql import Column
from pyspark.sql.functions import col, format_string, lit, replace, when

from brewline.conventions import CALORIE_THRESHOLD, COUNT_TOPIC, SUM_TOPIC

# Format strings for exported records and the two labeled totals. Nulls are rendered as "null".
RECORD_FORMAT = "Topic: %s, Key: %s, Value: %s"
COUNT_FORMAT = f"Drinks over {CALORIE_THRESHOLD} kcal: %s"
SUM_FORMAT = "Calories in drinks without milk: %s"


def replace_line_breaks(text: Column) -> Column:
    """Replace each carriage return and line feed with a space."""
    for line_break in "\r\n":
        text = replace(text, lit(line_break), lit(" "))
    return text


def format_record_line() -> Column:
    """Format a record's topic, key and payload as a single line."""
    return replace_line_breaks(
        format_string(RECORD_FORMAT, "topic", "rec_key", "payload")
    )


def format_total_line() -> Column:
    """Format a running total update, prefixed with the label for its topic."""
    topic = col("topic")
    return when(topic == COUNT_TOPIC, format_string(COUNT_FORMAT, "payload")).when(
        topic == SUM_TOPIC, format_string(SUM_FORMAT, "payload")
    )
