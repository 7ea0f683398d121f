"""Exact nearest neighbour search for low-dimensional points.

The distinct targets are partitioned into tiles. Each distinct query searches its closest tile
first, and then only the tiles whose bounding box is closer than that initial match.
"""

import math
import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    lit,
    pandas_udf,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from brewline.operators.keyed import join_lookup
from brewline.operators.ordered import MAX_SLICES, slice_number
from brewline.session import materialize

# Pickle this module's functions by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_QUERIES_PER_TASK = 100_000
_DISTANCE_BATCH_SIZE = 1 << 15


def nearest_points(
    queries: DataFrame, targets: DataFrame, group: str, axes: Sequence[str]
) -> DataFrame:
    """Add the ``nearest_id`` and Euclidean ``distance`` of each query's nearest target in its group.

    Both inputs need finite coordinate columns ``axes`` and a low-cardinality ``group`` column;
    targets also need an ``id``. The new columns are null if a group has no targets.
    """
    point_cols = [group, *axes]
    tiled = _assign_tiles(
        materialize(targets.groupBy(*point_cols).agg(F.min("id").alias("id"))),
        point_cols,
    )
    boxes = _BoundingBoxes(tiled, group, axes)
    distinct_queries = queries.select(*point_cols).distinct()

    initial_matches = materialize(
        _search_tiles(
            distinct_queries.withColumn("tile", boxes.closest()), tiled, group, axes
        )
    )
    extra_probes = initial_matches.select(
        *point_cols, explode(boxes.nearer_than_found()).alias("tile")
    )
    candidates = initial_matches.unionByName(
        _search_tiles(extra_probes, tiled, group, axes)
    )
    best = candidates.groupBy(*point_cols).agg(
        F.min(struct("distance", "nearest_id")).alias("best")
    )
    return join_lookup(queries, best.select(*point_cols, "best.*"), point_cols)


def _assign_tiles(targets: DataFrame, point_cols: Sequence[str]) -> DataFrame:
    """Assign targets to tiles by range partitioning along each axis in turn.

    A query scans every bounding box and then every target in a tile, so its cost is lowest when
    the tile count is on the order of the square root of the target count.
    """
    group, *axes = point_cols
    num_tiles = min(math.isqrt(targets.count()) // 4 + 1, MAX_SLICES)
    tiled = targets.withColumn("tile", lit(0))
    for depth, axis in enumerate(axes, start=1):
        num_slices = math.ceil(num_tiles ** (depth / len(axes)))
        tiled = tiled.withColumn(
            "tile", slice_number(tiled, [group, "tile", axis, "id"], num_slices)
        )
    return materialize(tiled)


class _BoundingBoxes:
    """Index of tile bounding boxes, with at most ``MAX_SLICES`` per group."""

    def __init__(self, tiled: DataFrame, group: str, axes: Sequence[str]) -> None:
        low = array(*map(F.min, axes))
        high = array(*map(F.max, axes))
        corners = [low.alias("low"), high.alias("high")]
        boxes = (
            tiled.groupBy(group, "tile").agg(*corners).toPandas().sort_values("tile")
        )
        self._by_group = {
            label: (pdf["tile"].to_numpy(), np.stack(pdf["low"]), np.stack(pdf["high"]))
            for label, pdf in boxes.groupby(group)
        }
        self._group = group
        self._axes = list(axes)

    def closest(self) -> Column:
        """Return the tile whose box is closest to each query, or -1 if its group has no tiles."""

        @pandas_udf("int")
        def find_closest_tile(queries: pd.DataFrame) -> pd.Series:
            result = np.full(len(queries), -1)
            for indices, tiles, distances in self._distances(queries):
                result[indices] = tiles[distances.argmin(axis=1)]
            return pd.Series(result)

        return find_closest_tile(struct(self._group, *self._axes))

    def nearer_than_found(self) -> Column:
        """Return the tiles other than ``tile`` that could hold a target closer than ``distance``."""

        @pandas_udf("array<int>")
        def find_candidate_tiles(queries: pd.DataFrame) -> pd.Series:
            result = [[]] * len(queries)
            best_distances = queries["distance"].to_numpy()
            searched_tiles = queries["tile"].to_numpy()
            for indices, tiles, distances in self._distances(queries):
                is_candidate = (distances < best_distances[indices, None]) & (
                    tiles != searched_tiles[indices, None]
                )
                for index, mask in zip(indices, is_candidate):
                    result[index] = tiles[mask]
            return pd.Series(result)

        return find_candidate_tiles(
            struct(self._group, *self._axes, "tile", "distance")
        )

    def _distances(self, queries: pd.DataFrame) -> Iterator[tuple[np.ndarray, ...]]:
        points = queries[self._axes].to_numpy()
        for label, (tiles, low, high) in self._by_group.items():
            for indices in _chunks(
                np.flatnonzero(queries[self._group] == label), len(tiles)
            ):
                yield indices, tiles, _box_distances(points[indices], low, high)


def _search_tiles(
    probes: DataFrame, tiled: DataFrame, group: str, axes: Sequence[str]
) -> DataFrame:
    """Find the nearest target for each (query, tile) probe, replicating hot tiles across tasks."""
    tile_keys = [group, "tile"]
    probes = materialize(probes)
    salt_counts = probes.groupBy(*tile_keys).agg(
        ceil(count("*") / _QUERIES_PER_TASK).alias("copies")
    )
    salted_probes = join_lookup(probes, salt_counts, tile_keys).withColumn(
        "copy", pmod(xxhash64(*axes), "copies")
    )
    salts = explode(sequence(lit(0), col("copies") - 1)).alias("copy")
    replicated_targets = tiled.join(salt_counts, tile_keys).select(
        *tiled.columns, salts
    )
    columns, axes = probes.columns, list(axes)

    def search_tile(queries: pd.DataFrame, targets: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or targets.empty:
            return pd.DataFrame()
        targets = targets.sort_values("id")
        candidates = targets[axes].to_numpy()
        nearest_indices, min_distances = [], []
        for points in _chunks(queries[axes].to_numpy(), len(targets)):
            distances = _point_distances(points, candidates)
            nearest_indices.append(distances.argmin(axis=1))
            min_distances.append(distances.min(axis=1))
        ids = targets["id"].to_numpy()[np.concatenate(nearest_indices)]
        return queries[columns].assign(
            nearest_id=ids, distance=np.concatenate(min_distances)
        )

    schema = probes.schema[:].add("nearest_id", "long").add("distance", "double")
    cogrouped = salted_probes.groupBy(*tile_keys, "copy").cogroup(
        replicated_targets.groupBy(*tile_keys, "copy")
    )
    return cogrouped.applyInPandas(search_tile, schema)


def _chunks(rows: np.ndarray, distances_per_row: int) -> Iterator[np.ndarray]:
    chunk_size = max(1, _DISTANCE_BATCH_SIZE // distances_per_row)
    return (
        rows[start : start + chunk_size] for start in range(0, len(rows), chunk_size)
    )


def _point_distances(points: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the pairwise Euclidean distances between ``points`` and ``targets``."""
    return np.sqrt(sum((p[:, None] - t) ** 2 for p, t in zip(points.T, targets.T)))


def _box_distances(
    points: np.ndarray, lows: np.ndarray, highs: np.ndarray
) -> np.ndarray:
    """Return the distance from each point to each bounding box, or 0 if the point is inside it."""
    axis_gaps = (
        np.maximum(np.maximum(low - coords[:, None], coords[:, None] - high), 0)
        for coords, low, high in zip(points.T, lows.T, highs.T)
    )
    return np.sqrt(sum(gap**2 for gap in axis_gaps))
