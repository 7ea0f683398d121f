"""Error struct shared by the operators that validate raw input."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, struct

ERROR_FIELD_TYPES = {"reason": "string", "field_name": "string"}


def validation_error(reason: Column | str, field_name: str | None = None) -> Column:
    """Build an error struct with the failure reason and the name of the invalid field, if any."""
    return struct(
        lit(reason).alias("reason"), lit(field_name).cast("string").alias("field_name")
    )
