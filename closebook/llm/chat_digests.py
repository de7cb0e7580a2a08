"""Checksums of formatted conversations, computed by parsing their texts and loss masks."""

from collections import Counter
from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import groupby, islice
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.llm.chat import parse_conversations
from closebook.llm.workers import Batches, Columns, map_batches

_CONVERSATION_KEY = ("tree_id", "branch")
_SUM_COLUMNS = ("n_turns", "loss_chars", "formatted_chars")
_HASH_COLUMNS = ("turns", "loss")
_BATCH_ROWS = 1024


def digest_conversations(conversations: DataFrame) -> DataFrame:
    """Compute one digest row per conversation from `format_conversations`, across all its parts.

    Returns `tree_id`, `branch`, `n_turns`, `loss_chars`, `formatted_chars`, `turns_sha256` (of each
    turn's role and text, both newline-terminated) and `loss_sha256` (of all text in the loss mask).

    Single-part conversations are hashed without a shuffle. SHA-256 digests can't be merged, so
    multipart conversations are streamed in order, batch by batch. Empty input returns no rows.
    """
    single_part_digests = _extract_digest_inputs(
        conversations.filter("n_parts = 1")
    ).select(
        *_CONVERSATION_KEY,
        *_SUM_COLUMNS,
        *(F.sha2(name, 256).alias(f"{name}_sha256") for name in _HASH_COLUMNS),
    )
    parts = _extract_digest_inputs(conversations.filter("n_parts > 1"))
    sorted_parts = parts.repartition(*_CONVERSATION_KEY).sortWithinPartitions(
        *_CONVERSATION_KEY, "part"
    )
    return single_part_digests.union(
        map_batches(sorted_parts, _digest_in_order, single_part_digests.schema.toDDL())
    )


def _extract_digest_inputs(conversations: DataFrame) -> DataFrame:
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    loss_text = F.array_join("loss_texts", "")
    return parse_conversations(conversations).select(
        *_CONVERSATION_KEY,
        "part",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.length(loss_text).cast("bigint").alias("loss_chars"),
        F.length("text").cast("bigint").alias("formatted_chars"),
        F.array_join(lines, "").alias("turns"),
        loss_text.alias("loss"),
    )


def _digest_in_order(batches: Batches) -> Iterator[Columns]:
    parts = (part for batch in batches for part in batch.to_pylist())
    rows = (
        dict(zip(_CONVERSATION_KEY, key)) | _digest_parts(group)
        for key, group in groupby(parts, itemgetter(*_CONVERSATION_KEY))
    )
    while chunk := list(islice(rows, _BATCH_ROWS)):
        yield {name: [row[name] for row in chunk] for name in chunk[0]}


def _digest_parts(parts: Iterable[Columns]) -> dict[str, int | str]:
    sums = Counter()
    hashers = {name: sha256() for name in _HASH_COLUMNS}
    for part in parts:
        sums.update({name: part[name] for name in _SUM_COLUMNS})
        for name, hasher in hashers.items():
            hasher.update(part[name].encode())
    return {
        **sums,
        **{f"{name}_sha256": hasher.hexdigest() for name, hasher in hashers.items()},
    }
