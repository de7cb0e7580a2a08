"""Format conversations as training texts with a loss mask.

Each turn is serialized as `<turn>ROLE<turn:text>TEXT</turn>` plus a newline. To prevent marker
injection, anything in a role or text that resembles a marker is escaped with a backslash after the
`<`, even if it is already escaped. Removing one backslash reverses this. Other text is unchanged.
"""

from collections.abc import Collection, Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebook.llm.arrays import as_list
from closebook.llm.reply_trees import select_best_paths
from closebook.llm.workers import Batches, Columns, map_batches, slice_text_batches

OPEN = "<turn>"
TEXT = "<turn:text>"
CLOSE = "</turn>\n"

_PART_COLUMNS = ["tree_id", "branch", "part", "n_parts"]


def escape_markers(text: Column) -> Column:
    """Escape anything in the text that resembles a turn marker."""
    return F.regexp_replace(text, r"<(?=\\*/?turn)", r"<\\")


def unescape(text: Column) -> Column:
    """Reverse `escape_markers`."""
    return F.regexp_replace(text, r"<\\(?=\\*/?turn)", "<")


def format_conversations(
    messages: DataFrame,
    branches: int = 1,
    trained_roles: Collection[str] = ("assistant",),
    part_turns: int = 1024,
) -> DataFrame:
    """Format each path from `select_best_paths`, which documents how malformed rows are handled.

    Returns `tree_id`, `branch`, `part`, `n_parts`, `path_score`, the formatted `text`, and
    `loss_spans`: the zero-based `start` and `length`, in code points of the formatted text, of each
    message whose role is in `trained_roles`.

    Each row holds at most `part_turns` turns, so no task has to hold all of a long conversation.
    To reassemble one, concatenate its texts in order of the zero-based `part`.
    """
    if part_turns < 1:
        raise ValueError("part_turns must be positive")
    turns = select_best_paths(messages, branches).withColumns(
        {
            "opening": F.concat(
                F.lit(OPEN), escape_markers(F.col("role")), F.lit(TEXT)
            ),
            "text": escape_markers(F.col("text")),
            "part": F.floor(F.col("position") / part_turns),
            "n_parts": F.ceil(F.col("length") / part_turns),
        }
    )
    turn = F.concat("opening", "text", F.lit(CLOSE))
    turn_end = F.sum(F.length(turn)).over(
        Window.partitionBy(_PART_COLUMNS).orderBy("position")
    )
    span = F.struct(
        (turn_end - len(CLOSE) - F.length("text")).alias("start"),
        F.length("text").alias("length"),
    )
    sorted_turns = F.sort_array(
        F.collect_list(F.struct("position", turn.alias("turn")))
    )
    return (
        turns.withColumn("span", F.when(F.col("role").isin(*trained_roles), span))
        .groupBy(_PART_COLUMNS)
        .agg(
            F.max("path_score").alias("path_score"),
            F.array_join(sorted_turns["turn"], "").alias("text"),
            F.sort_array(F.collect_list("span")).alias("loss_spans"),
        )
    )


def parse_conversations(conversations: DataFrame) -> DataFrame:
    """Parse the formatted text, adding its `turns` and the `loss_texts` that the mask selects."""

    def extract_loss_texts(batches: Batches) -> Iterator[Columns]:
        # Slice in Python, because Spark's substring rescans the text from the start for every span.
        for batch in slice_text_batches(batches):
            loss_texts = [
                [text[span["start"] : span["start"] + span["length"]] for span in spans]
                for text, spans in zip(
                    as_list(batch["text"]), batch["loss_spans"].to_pylist()
                )
            ]
            yield {
                **dict(zip(batch.column_names, batch.columns)),
                "loss_texts": loss_texts,
            }

    def parse_turn(turn: Column) -> Column:
        fields = F.split(F.substr(turn, F.lit(len(OPEN) + 1)), TEXT, 2)
        return F.struct(
            unescape(fields[0]).alias("role"), unescape(fields[1]).alias("text")
        )

    schema = f"{conversations.schema.toDDL()}, loss_texts array<string>"
    return map_batches(conversations, extract_loss_texts, schema).withColumns(
        {
            "turns": F.transform(
                F.array_remove(F.split("text", CLOSE), ""), parse_turn
            ),
            "loss_texts": F.transform("loss_texts", unescape),
        }
    )
