"""Flatten reply trees into linear conversations.

Paths are enumerated by pointer jumping, so the number of self-joins is logarithmic in the maximum
tree depth. The joins carry only ids and running scores. Only the selected paths are expanded into
turns and joined to their texts.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    desc,
    expr,
    inline,
    lit,
    nanvl,
    struct,
)

from tiffin.execution import pinned
from tiffin.llm.chat_template import ChatTemplate
from tiffin.operators.joins import Lookup

_KEY = ("tree_id", "branch_rank")
_ATTRIBUTES = ("leaf_id", "branch_score")
BRANCH_COLUMNS = (*_KEY, *_ATTRIBUTES)


def format_reply_trees(
    messages: DataFrame,
    branches_per_tree: int = 1,
    template: ChatTemplate = ChatTemplate(),
) -> DataFrame:
    """Format the top-ranked root-to-leaf paths of each tree, one conversation per path.

    ``messages`` must have integer ``tree_id``, ``message_id`` and ``parent_id`` columns, plus
    ``role``, ``text`` and ``score``; other columns are ignored. The result has ``BRANCH_COLUMNS``
    and the columns from :meth:`ChatTemplate.format`. Empty input gives an empty result.

    Branches are ranked by mean message score, treating null and NaN as 0. Ties go to the longer
    branch, then to the smaller leaf id. A message with a null or missing parent is a root. Messages
    with a null tree or message id, and those in or descended from a cycle, are excluded. Rows are
    deduplicated on both ids, keeping the highest score. Null roles and texts are treated as empty.

    Trees can be any size, but each path becomes a single value and must fit in one task's memory.
    """
    return template.format(
        select_best_branches(messages, branches_per_tree), _KEY, _ATTRIBUTES
    )


def select_best_branches(messages: DataFrame, branches_per_tree: int = 1) -> DataFrame:
    """Return the top paths' turns: ``BRANCH_COLUMNS``, 0-based ``position``, ``role``, ``text``."""
    messages = pinned(_deduplicate_messages(messages))
    paths, jump_tables = _paths_to_roots(messages)
    parent_keys = messages.select(
        "tree_id", col("parent_id").alias("message_id")
    ).distinct()
    rank_window = Window.partitionBy("tree_id").orderBy(
        desc("branch_score"), desc("length"), "message_id"
    )
    turns = (
        paths.join(parent_keys, ["tree_id", "message_id"], "left_anti")
        .withColumns(
            {"leaf_id": col("message_id"), "branch_score": expr("total / length")}
        )
        .withColumn("branch_rank", F.row_number().over(rank_window))
        .filter(col("branch_rank") <= branches_per_tree)
        .select(*BRANCH_COLUMNS, "message_id", (col("length") - 1).alias("position"))
    )
    for level in reversed(range(len(jump_tables))):
        turns = _add_ancestors(turns, jump_tables[level], 2**level)
    turns_with_text = turns.join(messages, ["tree_id", "message_id"])
    return turns_with_text.select(*BRANCH_COLUMNS, "position", "role", "text")


def as_reply_chains(conversations: DataFrame) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into single-branch trees.

    Every row becomes a message, including duplicates. Null turns sort last, and ties are broken by
    role and text.
    """
    turn_window = Window.partitionBy("conv_id").orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    row_number = F.row_number().over(turn_window)
    return conversations.select(
        col("conv_id").alias("tree_id"), row_number.alias("message_id"), "role", "text"
    ).withColumns({"parent_id": expr("nullif(message_id - 1, 0)"), "score": lit(0.0)})


def _deduplicate_messages(messages: DataFrame) -> DataFrame:
    id_columns = [
        col(name).cast("bigint") for name in ("tree_id", "message_id", "parent_id")
    ]
    score = coalesce(nanvl(col("score").cast("double"), lit(0.0)), lit(0.0))
    dedup_window = Window.partitionBy("tree_id", "message_id").orderBy(
        desc("score"), "parent_id", "role", "text"
    )
    return (
        messages.select(*id_columns, "role", "text", score.alias("score"))
        .dropna(subset=["tree_id", "message_id"])
        .withColumn("copy", F.row_number().over(dedup_window))
        .filter("copy = 1")
        .drop("copy")
    )


def _paths_to_roots(messages: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Return each message's path ``length`` and ``total`` score, and a jump table per iteration.

    In an incomplete path, ``above`` points to the next ancestor. Each iteration prepends that
    ancestor's path, so jump table n maps messages to their ancestors 2**n levels up.
    """
    paths = messages.selectExpr(
        "tree_id", "message_id", "parent_id AS above", "1L AS length", "score AS total"
    )
    message_count = messages.count()
    complete_paths = []
    jump_tables = []
    prev_incomplete_count = None
    while True:
        complete_paths.append(paths.filter("above IS NULL"))
        incomplete_paths = paths.filter("above IS NOT NULL")
        incomplete_count = incomplete_paths.count()
        # Each iteration completes at least one path unless all remaining paths lead into cycles.
        if incomplete_count in (0, prev_incomplete_count):
            return reduce(DataFrame.union, complete_paths), jump_tables
        prev_incomplete_count = incomplete_count
        jump_tables.append(incomplete_paths.select("tree_id", "message_id", "above"))

        ancestor_paths = reduce(
            DataFrame.union, complete_paths, incomplete_paths
        ).select(
            _message_key("message_id"),
            *(
                col(name).alias(f"upper_{name}")
                for name in ("above", "length", "total")
            ),
        )
        descendant_paths = incomplete_paths.select("*", _message_key("above"))
        ancestor_lookup = Lookup.measured(ancestor_paths, "address", message_count)
        paths = pinned(
            ancestor_lookup.join(descendant_paths, spread_by=["message_id"]).selectExpr(
                "tree_id",
                "message_id",
                "upper_above AS above",
                "length + coalesce(upper_length, 0) AS length",
                "total + coalesce(upper_total, 0) AS total",
            )
        )


def _message_key(id_column: str) -> Column:
    return struct("tree_id", col(id_column).alias("message_id")).alias("address")


def _add_ancestors(turns: DataFrame, jump_table: DataFrame, distance: int) -> DataFrame:
    """Add a row for each turn's ancestor ``distance`` levels up, if it has one."""
    ancestor = struct(
        col("above").alias("message_id"), (col("position") - distance).alias("position")
    )
    return (
        turns.join(jump_table, ["tree_id", "message_id"], "left")
        .select(
            *BRANCH_COLUMNS, inline(array(struct("message_id", "position"), ancestor))
        )
        .filter("position >= 0")
    )
