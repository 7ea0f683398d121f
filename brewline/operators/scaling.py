"""Z-score standardisation of columns measured in different units."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, lit, stddev_pop


@dataclass(frozen=True)
class ColumnStats:
    """A column's mean and population standard deviation."""

    name: str
    mean: float
    deviation: float

    def standardised(self) -> Column:
        """Return the column's z-score, or 0 if the column is constant."""
        if self.deviation > 0:
            return (col(self.name) - self.mean) / self.deviation
        return lit(0.0)


def compute_column_stats(df: DataFrame, names: Sequence[str]) -> list[ColumnStats]:
    """Compute the mean and standard deviation of each named column in one pass over ``df``."""
    stats = df.agg(*(array(avg(name), stddev_pop(name)) for name in names)).first()
    return [
        ColumnStats(name, mean or 0.0, stddev or 0.0)
        for name, (mean, stddev) in zip(names, stats)
    ]
