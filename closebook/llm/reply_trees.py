"""Flatten reply trees into linear conversations.

A table of messages has `tree_id`, `message_id`, `parent_id`, `role`, `text` and `score`. Paths are
found by pointer doubling: each self-join doubles the distance to a message's known ancestor, so
trees of depth d take log d joins. Only the ids of messages that haven't reached their root take
part in the next join; texts are joined once, to the selected paths.
"""

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from closebook.llm.corpus import sanitize_text
from closebook.llm.rounds import CheckpointTables
from closebook.operators.frames import union_all
from closebook.operators.lookup import Lookup

_MESSAGE_KEY = ["tree_id", "message_id"]
_ANCESTOR_KEY = ["tree_id", "above"]
_PATH_COLUMNS = ["tree_id", "branch", "path_score", "length"]


def turns_to_messages(turns: DataFrame, block_turns: int = 4096) -> DataFrame:
    """Convert rows (`conv_id`, `turn`, `role`, `text`) to messages that reply to the previous turn.

    All rows are kept: null turns sort last, and ties are broken by role and text. Turns are
    numbered in blocks of `block_turns` values, which spreads a long conversation across tasks.
    """
    block = F.coalesce(
        F.floor(F.col("turn") / block_turns).cast("bigint"), F.lit(2**63 - 1)
    )
    turns = turns.select("conv_id", "turn", "role", "text", block.alias("block"))
    running_count = F.sum("count").over(Window.partitionBy("conv_id").orderBy("block"))
    block_sizes = turns.groupBy("conv_id", "block").count()
    offsets = block_sizes.select(
        "conv_id", "block", (running_count - F.col("count")).alias("earlier")
    )
    turns = Lookup(offsets.filter("earlier > 0"), ["conv_id", "block"]).join(turns)

    window = Window.partitionBy("conv_id", "block").orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    position = F.zeroifnull("earlier") + F.row_number().over(window)
    return turns.select(
        F.col("conv_id").alias("tree_id"),
        position.alias("message_id"),
        F.nullif(position - 1, F.lit(0)).alias("parent_id"),
        "role",
        "text",
        F.lit(0.0).alias("score"),
    )


def select_best_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Return the messages on the top `branches` root-to-leaf paths of each tree.

    Paths are ranked by mean message score, then by length (both descending), then by leaf id.
    Returns `tree_id`, `branch` (the rank, from 1), `path_score`, the path's `length`, `position`
    (from 0 at the root), `message_id`, `role` and `text`.

    A null score becomes 0, and a null role or text becomes empty. A message whose parent is null or
    missing is a root. Messages are dropped if they have no tree or message id, or if they lead into
    a cycle and so have no root. Rows with the same ids are deduplicated by greatest (score, parent,
    role, text). Other columns are ignored, and empty input produces empty output.
    """
    checkpoints = CheckpointTables(messages.sparkSession, "reply-trees")
    messages = checkpoints.store(
        messages.dropna(subset=_MESSAGE_KEY).select(
            *_MESSAGE_KEY,
            F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score"),
            F.col("parent_id")
            .try_cast(messages.schema["message_id"].dataType)
            .alias("parent_id"),
            sanitize_text("role").alias("role"),
            sanitize_text().alias("text"),
        )
    )

    ancestor_tables = _build_ancestor_tables(
        _deduplicate_messages(messages, "score", "parent_id"), checkpoints
    )
    parents = (
        ancestor_tables[0]
        .select("tree_id", F.col("above").alias("message_id"))
        .distinct()
    )
    leaves = (
        union_all(ancestor_tables)
        .filter("above IS NULL")
        .join(parents, _MESSAGE_KEY, "left_anti")
    )
    rank_window = Window.partitionBy("tree_id").orderBy(
        F.desc("path_score"), F.desc("length"), "message_id"
    )
    ranked = leaves.withColumn("path_score", F.col("total") / F.col("length"))
    ranked = ranked.withColumn("branch", F.row_number().over(rank_window))
    # Spark also applies this limit before the shuffle, so no single task receives a whole huge tree.
    ranked = ranked.filter(F.col("branch") <= branches)

    paths = ranked.select(
        *_PATH_COLUMNS, "message_id", (F.col("length") - 1).alias("position")
    )
    for level, ancestors in reversed(list(enumerate(ancestor_tables[:-1]))):
        paths = _add_ancestors(paths, ancestors, 2**level)
    texts = _deduplicate_messages(messages, "score", "parent_id", "role", "text")
    path_messages = checkpoints.store(paths).join(texts, _MESSAGE_KEY)
    return path_messages.select(
        *_PATH_COLUMNS, "position", "message_id", "role", "text"
    )


def _deduplicate_messages(messages: DataFrame, *columns: str) -> DataFrame:
    """Keep one row per message: the one with the greatest tuple of `columns`."""
    max_row = F.max(F.struct(*columns)).alias("row")
    return messages.groupBy(_MESSAGE_KEY).agg(max_row).select(*_MESSAGE_KEY, "row.*")


def _build_ancestor_tables(
    messages: DataFrame, checkpoints: CheckpointTables
) -> list[DataFrame]:
    """Build tables k = 0, 1, ... where `above` is the ancestor 2**k steps up, null past the root.

    `length` and `total` are the message count and score sum up to, but excluding, that ancestor.
    Once a message has passed its root it is omitted from later tables, so one deep tree doesn't
    force every iteration to rewrite all the shallow ones.
    """
    ancestors = messages.select(
        *_MESSAGE_KEY,
        F.col("parent_id").alias("above"),
        F.lit(1).cast("bigint").alias("length"),
        F.col("score").alias("total"),
    )
    tables, n_unresolved = [], None
    while True:
        observation = Observation()
        tables.append(
            checkpoints.store(
                ancestors.observe(observation, F.count("above").alias("climbing"))
            )
        )
        # Each iteration resolves at least one message, unless all the remaining ones lead to cycles.
        if observation.get["climbing"] in (0, n_unresolved):
            return tables
        n_unresolved = observation.get["climbing"]
        ancestors = _double_hops(
            tables[-1].filter("above IS NOT NULL"),
            union_all(tables).filter("above IS NULL"),
        )


def _double_hops(unresolved: DataFrame, resolved: DataFrame) -> DataFrame:
    """Advance each unresolved message's ancestor pointer to that ancestor's own pointer.

    Many messages may point to the same ancestor; the lookup spreads such hot keys across tasks.
    """
    ancestors = unresolved.union(resolved).toDF(
        *_ANCESTOR_KEY, "next", "more_length", "more_total"
    )
    referenced = ancestors.join(
        unresolved.select(_ANCESTOR_KEY).distinct(), _ANCESTOR_KEY, "left_semi"
    )
    joined = Lookup(referenced, _ANCESTOR_KEY).join(unresolved)
    return joined.select(
        *_MESSAGE_KEY,
        F.col("next").alias("above"),
        (F.col("length") + F.zeroifnull("more_length")).alias("length"),
        (F.col("total") + F.zeroifnull("more_total")).alias("total"),
    )


def _add_ancestors(paths: DataFrame, ancestors: DataFrame, steps: int) -> DataFrame:
    """Add each message's ancestor `steps` levels up to its path, if there is one."""
    joined = paths.join(
        ancestors.filter("above IS NOT NULL").select(*_MESSAGE_KEY, "above"),
        _MESSAGE_KEY,
        "left",
    )
    message = F.struct("message_id", "position")
    ancestor = F.struct(
        F.col("above").alias("message_id"),
        (F.col("position") - steps).alias("position"),
    )
    message_and_ancestor = F.inline(F.array(message, ancestor))
    return joined.select(*_PATH_COLUMNS, message_and_ancestor).filter("position >= 0")
