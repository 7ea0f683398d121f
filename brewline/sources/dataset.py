"""Readers for the input tables, each a ``<name>.parquet`` file or directory in ``data_dir``."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from brewline.conventions import DRINKS_TOPIC, NUTRITION_TOPIC, PRODUCTS_TOPIC
from brewline.operators.keyed import union_all, union_tagged
from brewline.schemas import LINE_SCHEMA, POSITION_SCHEMA, PRODUCT_SCHEMA, RECORD_SCHEMA
from brewline.sources.positions import Positions, is_unread
from brewline.sources.topics import TopicSource, default_batch_bytes

CSV_LINES = "product_csv"
PRODUCTS = "coffee_products"
PRODUCT_RECORDS = "product_topic"
DRINKS = "drinks_info"
NUTRITION = "nutrition_info"
RESULT_RECORDS = "downstream_topics"
POSITIONS = "consumer_offsets"

JOIN_INPUTS = (DRINKS, NUTRITION)
INPUT_RECORDS = (PRODUCT_RECORDS, *JOIN_INPUTS)
ALL_RECORDS = (*INPUT_RECORDS, RESULT_RECORDS)

# Each input table holds one topic. All other topics share the results table.
TOPIC_BY_TABLE = {
    PRODUCT_RECORDS: PRODUCTS_TOPIC,
    DRINKS: DRINKS_TOPIC,
    NUTRITION: NUTRITION_TOPIC,
}

SCHEMAS = {
    CSV_LINES: LINE_SCHEMA,
    PRODUCTS: PRODUCT_SCHEMA,
    POSITIONS: POSITION_SCHEMA,
    **dict.fromkeys(ALL_RECORDS, RECORD_SCHEMA),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a stored table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with enough partitions for parsing, which costs far more than the scan."""
    return spread(read_table(spark, data_dir, name))


def spread(rows: DataFrame) -> DataFrame:
    """Repartition by the first column (an id) if there are fewer input splits than cores.

    Larger inputs are returned without a shuffle.
    """
    return _repartition_to_default_parallelism(rows) if _has_few_splits(rows) else rows


def _has_few_splits(rows: DataFrame) -> bool:
    return (
        rows.rdd.getNumPartitions() < rows.sparkSession.sparkContext.defaultParallelism
    )


def _repartition_to_default_parallelism(rows: DataFrame) -> DataFrame:
    return rows.repartition(
        rows.sparkSession.sparkContext.defaultParallelism, rows.columns[0]
    )


def read_tables(spark: SparkSession, data_dir: str, names: Iterable[str]) -> DataFrame:
    """Read and union several stored tables, adding each row's table name as ``source_table``."""
    tables = {name: read_table(spark, data_dir, name) for name in names}
    return union_tagged(tables, "source_table")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a stored table in place, in size-limited micro-batches with no ordering guarantee."""
    batch_bytes = default_batch_bytes(spark)
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # The file stream source rejects a path to a single file, but accepts a glob that matches it.
    stream = reader.parquet(f"{data_dir}/{{{name}.parquet}}")
    return (
        _repartition_to_default_parallelism(stream)
        if _has_few_splits(read_table(spark, data_dir, name))
        else stream
    )


@dataclass(frozen=True)
class StoredTopics(TopicSource):
    """Topics backed by the tables in a data directory. Streams are unordered; see ``replay``."""

    spark: SparkSession
    data_dir: str

    def read(self, *topics: str) -> DataFrame:
        return self._load(read_table, topics)

    def stream(
        self, *topics: str, start: Positions | None = None, any_order: bool = False
    ) -> DataFrame:
        return self._load(stream_table, topics).filter(
            is_unread(start or {}, self.partitioned)
        )

    def _load(
        self, load_table: Callable[..., DataFrame], topics: tuple[str, ...]
    ) -> DataFrame:
        topic_dfs = [
            load_table(self.spark, self.data_dir, table).withColumn("topic", lit(topic))
            for table, topic in TOPIC_BY_TABLE.items()
            if topic in topics
        ]
        if result_topics := [
            topic for topic in topics if topic not in TOPIC_BY_TABLE.values()
        ]:
            results = load_table(self.spark, self.data_dir, RESULT_RECORDS)
            topic_dfs.append(results.filter(col("topic").isin(result_topics)))
        return union_all(topic_dfs)
