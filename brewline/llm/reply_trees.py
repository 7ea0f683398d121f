"""Select and format the best branches of reply trees, using only DataFrame functions.

A *message* has ``tree_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``.

Paths are found by pointer jumping: each self-join doubles the distance covered, so a thread of a
thousand replies takes ten iterations. The joins carry only ids and sums, never texts or full paths.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    collect_list,
    desc,
    inline,
    lit,
    nanvl,
    nullif,
    row_number,
    struct,
    zeroifnull,
)

from brewline.llm.chat_template import format_turns
from brewline.llm.corpus import null_to_empty
from brewline.operators.keyed import join_lookup, top_n_per_key, union_all
from brewline.session import materialize


def turns_to_messages(turns: DataFrame) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` to single-branch trees.

    Each row becomes a message whose parent is the previous row. Null turns sort last, and ties are
    broken by role and text. A null role or text becomes an empty string, and all rows with a null
    ``conv_id`` form one conversation.
    """
    filled = turns.select(
        "conv_id",
        "turn",
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )
    turn_window = Window.partitionBy("conv_id").orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    return filled.withColumn("message_id", row_number().over(turn_window)).select(
        col("conv_id").alias("tree_id"),
        "message_id",
        nullif(col("message_id") - 1, lit(0)).alias("parent_id"),
        "role",
        "text",
        lit(0.0).alias("score"),
    )


def format_conversations(turns: DataFrame) -> DataFrame:
    """Format linear conversations, reading and shuffling the texts only once.

    Equivalent to ``format_best_branches(turns_to_messages(turns))``.
    """
    # Role and text don't affect the tree structure, so the paths can be computed without them.
    blank_turns = turns.withColumns({"role": lit(""), "text": lit("")})
    return _format_paths(
        best_branches(turns_to_messages(blank_turns)), turns_to_messages(turns)
    )


def format_best_branches(messages: DataFrame, per_tree: int = 1) -> DataFrame:
    """Format each tree's top ``per_tree`` root-to-leaf paths, one conversation per path.

    Returns ``tree_id``, ``branch`` (1 is the best), ``leaf_id``, ``branch_score`` and the columns
    of ``format_turns``. See ``best_branches`` for the ranking and the handling of malformed trees.
    Other columns are ignored, and empty input produces no rows. Trees can be any size, but each
    selected path becomes a single string and must fit in a task's memory.
    """
    return _format_paths(best_branches(messages, per_tree), messages)


def best_branches(messages: DataFrame, per_tree: int = 1) -> DataFrame:
    """Return one row per message on each tree's top paths, with its depth as ``position``.

    Paths are ranked by mean message score, treating null and NaN as 0. Ties go to the longer path,
    then to the smaller leaf id. A message whose parent is null or missing is a root. Messages whose
    ancestors form a cycle have no root and are excluded. Duplicate ids within a tree are
    deduplicated by keeping the highest score. Ids are compared with null-safe equality.
    """
    levels = _build_ancestor_levels(messages)
    resolved = union_all(level.filter(col("up").isNull()) for level in levels)
    leaves = _join_ancestors(resolved, levels[0], "left_anti").select(
        "tree_id",
        col("message_id").alias("leaf_id"),
        (col("total") / col("length")).alias("branch_score"),
        (col("length") - 1).alias("position"),
    )
    rank_order = [desc("branch_score"), desc("position"), asc_nulls_last("leaf_id")]
    top_leaves = top_n_per_key(leaves, ["tree_id"], rank_order, per_tree)

    # Rebuild the paths from the longest jump to the shortest: at each level, every message found
    # so far adds its ancestor at that distance.
    branch_cols = ["tree_id", "branch", "leaf_id", "branch_score"]
    paths = top_leaves.withColumnRenamed("place", "branch").withColumn(
        "message_id", col("leaf_id")
    )
    for exponent, level in reversed(list(enumerate(levels[:-1]))):
        ancestor_lookup = _filter_with_ancestor(level).select(
            "tree_id", "message_id", "up"
        )
        ancestor_position = (col("position") - 2**exponent).alias("position")
        current = struct("message_id", "position")
        ancestor = struct(col("up").alias("message_id"), ancestor_position)
        paths = (
            join_lookup(paths, ancestor_lookup, ["tree_id", "message_id"])
            .select(*branch_cols, inline(array(current, ancestor)))
            .filter(col("position") >= 0)
        )
    return paths.select(*branch_cols, "position", "message_id")


def _format_paths(paths: DataFrame, messages: DataFrame) -> DataFrame:
    key_cols = ["tree_id", "message_id"]
    content = struct(_score(), "parent_id", "role", "text").alias("content")
    step = struct("branch", "leaf_id", "branch_score", "position").alias("step")
    # Unlike a join, a union preserves partitioning by tree when both sides share it. If the
    # messages are already partitioned that way, only their path positions are shuffled.
    steps = paths.select(*key_cols, step).repartition("tree_id")
    turns = (
        union_all([messages.select(*key_cols, content), steps])
        .groupBy(*key_cols)
        .agg(F.max("content").alias("content"), collect_list("step").alias("steps"))
        .select("tree_id", inline("steps"), "content.role", "content.text")
    )
    return format_turns(
        turns, ["tree_id", "branch"], carried=["leaf_id", "branch_score"]
    )


def _build_ancestor_levels(messages: DataFrame) -> list[DataFrame]:
    """Build one ancestor table per pointer-jumping level.

    For each message, level k holds the ``length`` and score ``total`` of a path of up to 2^k
    messages towards the root. ``up`` is the next ancestor beyond that path. Once a message's path
    reaches the root, ``up`` is null and the message is omitted from later levels.
    """
    edge = F.max(struct(_score().alias("total"), col("parent_id").alias("up"))).alias(
        "link"
    )
    edges = messages.groupBy("tree_id", "message_id").agg(edge)
    initial_length = lit(1).cast("bigint").alias("length")
    levels = [
        materialize(edges.select("tree_id", "message_id", "link.*", initial_length))
    ]

    # If no message reaches a root in an iteration, all remaining messages lead into cycles.
    prev_num_unresolved = None
    while (num_unresolved := _filter_with_ancestor(levels[-1]).count()) not in (
        0,
        prev_num_unresolved,
    ):
        prev_num_unresolved = num_unresolved
        resolved_by_level = [level.filter(col("up").isNull()) for level in levels[:-1]]
        # When only a few long threads remain, the semi join keeps the rest out of the shuffle.
        resolved_ancestors = [
            _join_ancestors(df, levels[-1], "left_semi") for df in resolved_by_level
        ]
        ancestor_lookup = union_all([*resolved_ancestors, levels[-1]]).select(
            "tree_id",
            col("message_id").alias("up"),
            struct("total", "up", "length").alias("above"),
        )
        next_level = join_lookup(
            _filter_with_ancestor(levels[-1]), ancestor_lookup, ["tree_id", "up"]
        ).select(
            "tree_id",
            "message_id",
            (col("total") + zeroifnull("above.total")).alias("total"),
            col("above.up").alias("up"),
            (col("length") + zeroifnull("above.length")).alias("length"),
        )
        levels.append(materialize(next_level))
    return levels


def _filter_with_ancestor(level: DataFrame) -> DataFrame:
    return level.filter(col("up").isNotNull())


def _join_ancestors(messages: DataFrame, level: DataFrame, how: str) -> DataFrame:
    ancestor_keys = (
        _filter_with_ancestor(level).select(_key("up").alias("ancestor")).distinct()
    )
    return messages.join(ancestor_keys, _key("message_id") == col("ancestor"), how)


def _key(id_col: str) -> Column:
    return struct("tree_id", col(id_col).alias("message_id"))


def _score() -> Column:
    return zeroifnull(nanvl(col("score").cast("double"), lit(0.0)))
