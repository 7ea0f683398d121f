"""Graph algorithms whose iteration count is logarithmic in the length of the longest path."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from brewline.operators.keyed import join_lookup
from brewline.session import IterationCheckpointer


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each vertex (``name``) of a two-column edge list to its component's minimum (``least``).

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), until every component is a star centred on its minimum vertex.
    Neither step increases the edge count or collects a vertex's neighbours in one place.
    """
    endpoints = edge_list.columns
    edges = edge_list.select(
        greatest(*endpoints).alias("name"), least(*endpoints).alias("least")
    )
    checkpointer = IterationCheckpointer()
    edges = checkpointer.advance(edges.filter(col("name") != col("least")).distinct())
    while True:
        updated_edges = checkpointer.advance(_small_star(_large_star(edges)))
        edges = updated_edges.drop("moved")
        if updated_edges.filter("moved").isEmpty():
            roots = edges.select(col("least").alias("name"), "least").distinct()
            return edges.unionByName(roots)


def resolve_chains(edges: DataFrame) -> DataFrame:
    """Follow ``edges`` (one ``next`` per ``name``) to each chain's ``end`` and count the ``hops``.

    Both are null for a vertex that leads into a cycle. Pointer jumping doubles the distance covered
    in each iteration. If an iteration resolves no paths, no longer chain exists, so all remaining
    paths lead into cycles.
    """
    non_terminals = edges.select(col("name").alias("end"), lit(False).alias("finished"))
    first_hops = edges.select(
        "name", col("next").alias("end"), lit(1).cast("bigint").alias("hops")
    )
    checkpointer = IterationCheckpointer()
    paths = checkpointer.advance(
        join_lookup(first_hops, non_terminals, ["end"]).fillna({"finished": True})
    )

    is_finished = col("finished")
    previous_pending_count = None
    while (pending_count := paths.filter(~is_finished).count()) not in (
        0,
        previous_pending_count,
    ):
        previous_pending_count = pending_count
        successors = paths.select(
            col("name").alias("via"), "end", col("hops").alias("more"), "finished"
        )
        pending = paths.filter(~is_finished).select(
            "name", col("end").alias("via"), "hops"
        )
        extended = join_lookup(pending, successors, ["via"]).withColumn(
            "hops", col("hops") + col("more")
        )
        paths = checkpointer.advance(
            paths.filter(is_finished).unionByName(extended.select(*paths.columns))
        )
    return paths.select(
        "name", *(when(is_finished, col(c)).alias(c) for c in ("end", "hops"))
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("name").agg(F.min("least").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("name", "least")
    return join_lookup(edges, min_neighbours, ["least"]).select(
        "name",
        coalesce("lowest", "least").alias("least"),
        col("lowest").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each vertex and its other smaller neighbours to its minimum neighbour."""
    is_min_neighbour = col("least") == col("lowest")
    return (
        join_lookup(edges, _min_neighbours(edges), ["name"])
        .select(
            when(is_min_neighbour, col("name")).otherwise(col("least")).alias("name"),
            col("lowest").alias("least"),
            (col("moved") | ~is_min_neighbour).alias("moved"),
        )
        .groupBy("name", "least")
        .agg(F.max("moved").alias("moved"))
    )
