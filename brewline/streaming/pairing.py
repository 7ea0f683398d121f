"""A stream-stream join that keeps state only for windows that cross a batch boundary.

Spark's join writes every record to the state store and evicts it once its window has closed. In a
batch that spans a long time range, nearly all windows open and close within the batch. Their
records are called *settled* and go through a static join, so only the records near the batch
boundaries enter the state store.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, unix_micros, when

from brewline.conventions import DRINKS_TOPIC, NUTRITION_TOPIC
from brewline.functions.payloads import encode
from brewline.operators.interval_join import prepare_join_side, interval_join
from brewline.operators.keyed import union_all
from brewline.operators.lateness import restore_event_time, window_width, with_watermark
from brewline.schemas import PAYLOAD_TYPES, RECORD_TYPES, to_ddl

# Below this batch size, a separate static join costs more than the state it saves.
BULK_RECORDS = 20_000

_SIDES = (DRINKS_TOPIC, NUTRITION_TOPIC)
_SETTLED = "settled"
_MICROSECOND = timedelta(microseconds=1)


class JoinProgress(NamedTuple):
    """A join's input record count, and its inputs' stream times in microseconds.

    ``slower`` is the minimum stream time, or ``None`` until both inputs have one. ``faster`` is the
    maximum, or ``None`` until either input has one.
    """

    records: int
    slower: int | None
    faster: int | None


def summarise_progress(report: DataFrame) -> JoinProgress:
    """Aggregate per-topic ``records`` and ``stream_time`` rows into a ``JoinProgress``."""
    rows = report.select("records", unix_micros("stream_time").alias("time")).collect()
    times = [row.time for row in rows if row.time is not None]
    min_time = min(times) if len(times) == len(_SIDES) else None
    return JoinProgress(
        sum(row.records for row in rows), min_time, max(times, default=None)
    )


@dataclass(frozen=True)
class StreamIntervalJoin:
    """An ``interval_join`` that emits records with event time taken from the column ``time`` names.

    Output payloads contain the offsets and fields of both sides. Input rows have those fields as
    columns, and a ``deleted`` flag in place of a payload; tombstones only advance the watermark.
    """

    bound: timedelta
    lanes: DataFrame | None
    how: str = "inner"
    time: str = "pair_time"
    drink_fields: Sequence[str] = ()
    nutrition_fields: Sequence[str] = ()

    @property
    def schema(self) -> str:
        """The DDL schema of the output of ``settle``."""
        fields = {name: PAYLOAD_TYPES[name] for name in self._fields}
        return to_ddl(RECORD_TYPES | {"deleted": "boolean"} | fields)

    def settle(
        self, batch: DataFrame, before: JoinProgress, after: JoinProgress
    ) -> DataFrame:
        """Return join results for settled drinks, plus the records the stateful join may need.

        Later batches must not contain records that lag ``after.slower`` by more than the window
        width.
        """
        if after.slower is None or after.records - before.records < BULK_RECORDS:
            return batch
        bound_micros = self.bound // _MICROSECOND
        event_time = unix_micros("rec_time")
        is_drink = col("topic") == DRINKS_TOPIC
        # A nutrition record can skip the state store only if every drink in its window is settled.
        margin = when(is_drink, bound_micros).otherwise(2 * bound_micros)
        within_batch = (
            event_time + margin
            < after.slower - window_width(self.bound) // _MICROSECOND
        )
        if before.faster is not None:
            within_batch &= event_time - margin > before.faster
        is_settled = coalesce(within_batch, lit(False))
        results = self._join(
            batch.filter(is_drink & is_settled), batch.filter(~is_drink)
        )
        return union_all(
            [batch.filter(~is_settled), results.withColumn("topic", lit(_SETTLED))]
        )

    def results(self, read_stream: Callable[[], DataFrame]) -> DataFrame:
        """Union the settled results with a stateful join of the remaining records.

        ``read_stream`` must return a stream of the output of ``settle``.
        """

        def read_topic(topic: str) -> DataFrame:
            return read_stream().filter(col("topic") == topic)

        sides = (
            with_watermark(read_topic(topic), window_width(self.bound))
            for topic in _SIDES
        )
        joined = self._join(*sides).withColumn(
            "rec_time", restore_event_time("rec_time")
        )
        return joined.union(read_topic(_SETTLED).select(*joined.columns))

    @property
    def _fields(self) -> list[str]:
        return [*self.drink_fields, *self.nutrition_fields]

    def _join(self, drinks: DataFrame, nutrition: DataFrame) -> DataFrame:
        not_deleted = ~col("deleted")
        pairs = interval_join(
            prepare_join_side(drinks.filter(not_deleted), "drink", *self.drink_fields),
            prepare_join_side(
                nutrition.filter(not_deleted), "nutrition", *self.nutrition_fields
            ),
            self.bound,
            self.how,
            self.lanes,
        )
        payload = encode(["drink_offset", "nutrition_offset", *self._fields]).alias(
            "payload"
        )
        return pairs.select("rec_key", payload, col(self.time).alias("rec_time"))
