"""The salt plan of a streaming join, which must stay fixed for the lifetime of its checkpoint."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from brewline.operators.interval_join import SALT_BUCKET_SCHEMA
from brewline.streaming.runner import Run


def get_or_create_salt_plan(
    spark: SparkSession,
    run: Run,
    provided_plan: DataFrame | None,
    build_plan: Callable[[], DataFrame],
) -> DataFrame | None:
    """Return the job's persisted salt plan, or ``None`` if it has no hot keys.

    The first start persists ``provided_plan``, or the result of ``build_plan`` if none is given.
    """
    table = run.table(spark, "lanes", SALT_BUCKET_SCHEMA)
    if table.last_commit() is None:
        table.replace(build_plan() if provided_plan is None else provided_plan)
    salt_plan = table.read()
    return None if salt_plan.isEmpty() else salt_plan
