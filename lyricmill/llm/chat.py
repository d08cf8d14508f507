"""Format conversations for training and audit the formatted text."""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Callable, Iterable, Iterator
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lyricmill.llm.chat_template import (
    ChatTemplate,
    Transcript,
    parse_part,
    parse_turns,
    unescape,
)
from lyricmill.llm.documents import text_or_empty
from lyricmill.operators.joins import broadcast_if_small

_FORMATTED_SCHEMA = (
    "conv_id bigint, section bigint, piece bigint, is_whole boolean, n_turns bigint, text string,"
    " loss_spans array<struct<start: bigint, end: bigint>>,"
    " attachments array<struct<offset: bigint, type: string, uri: string, tokens: bigint>>,"
    " attachment_tokens bigint"
)
_AUDIT_SCHEMA = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string,"
    " formatted_chars bigint, attachment_tokens bigint"
)
_ROWS_PER_BATCH = 256
_LAST_SECTION = 2**63 - 1


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate | None = None,
    parts: str | None = None,
    max_turns: int = 1000,
) -> DataFrame:
    """Render turns (`conv_id`, `turn`, `role`, `text`) as one templated text per conversation.

    Turns are sorted by `turn`, nulls last, with ties broken by role and content. Duplicate rows are
    kept as separate turns. A null role or text is treated as empty, rows with a null `conv_id` are
    dropped, and other columns are not read. Empty input produces no rows.

    Args:
        parts: Column to read instead of `text`. It must be an array of structs with a `type` field
            and any subset of the fields of `Text`, `Image`, `Audio` and `Document`.
        max_turns: Longer conversations are partitioned by turn number and returned in full across
            multiple rows, ordered by `section` and `piece`, with `is_whole` set to false.

    Returns:
        A DataFrame with `conv_id`, `section`, `piece`, `is_whole`, `n_turns`, the `Transcript`
        fields `text`, `loss_spans` and `attachments`, and the total `attachment_tokens`.
    """
    template = template or ChatTemplate()
    text_parts = F.array(
        F.struct(F.lit("text").alias("type"), text_or_empty("text").alias("text"))
    )
    turns_df = turns_df.filter(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long"),
        F.col("turn").cast("long"),
        text_or_empty("role").alias("role"),
        (F.col(parts) if parts else text_parts).alias("parts"),
    )
    oversized_df = (
        turns_df.groupBy("conv_id").count().filter(F.col("count") > max_turns)
    )
    is_whole = F.col("count").isNull()
    section = F.coalesce(F.floor(F.col("turn") / max_turns), F.lit(_LAST_SECTION))
    turns_df = turns_df.join(
        broadcast_if_small(oversized_df), "conv_id", "left"
    ).withColumns(
        {"is_whole": is_whole, "section": F.when(is_whole, 0).otherwise(section)}
    )

    def format_partition(rows: Iterable[dict]) -> Iterator[dict]:
        for _, section_rows in itertools.groupby(
            rows, itemgetter("conv_id", "section")
        ):
            for piece in itertools.count():
                if not (chunk := list(itertools.islice(section_rows, max_turns))):
                    break
                yield _build_formatted_row(chunk, piece, template)

    sort_keys = "conv_id", "section", F.asc_nulls_last("turn"), "role", "parts"
    sorted_df = turns_df.repartition("conv_id", "section").sortWithinPartitions(
        *sort_keys
    )
    return _map_rows(sorted_df, format_partition, _FORMATTED_SCHEMA)


def audit_conversations(formatted_df: DataFrame) -> DataFrame:
    """Parse and checksum the output of `format_conversations` for comparison with the source.

    Hashing is sequential, so all rows of a split conversation are streamed through a single task.
    Unsplit conversations are not shuffled.

    Returns:
        One row per `conv_id` with `n_turns`; `turns_sha256`, computed over each turn's role and
        text, each followed by a newline; `loss_chars` and `loss_sha256`, computed over the
        unescaped text under the loss mask; `formatted_chars`; and `attachment_tokens`.
    """

    def audit_partition(rows: Iterable[dict]) -> Iterator[dict]:
        return itertools.starmap(
            _build_audit_row, itertools.groupby(rows, itemgetter("conv_id"))
        )

    split_df = formatted_df.filter("NOT is_whole").repartition("conv_id")
    split_df = split_df.sortWithinPartitions("conv_id", "section", "piece")
    unsplit_df = formatted_df.filter("is_whole")
    return _map_rows(unsplit_df, audit_partition, _AUDIT_SCHEMA).union(
        _map_rows(split_df, audit_partition, _AUDIT_SCHEMA)
    )


def _build_formatted_row(turns: list[dict], piece: int, template: ChatTemplate) -> dict:
    transcript = Transcript(template)
    for turn in turns:
        transcript.add_turn(turn["role"], map(parse_part, turn["parts"] or ()))
    return {
        **{name: turns[0][name] for name in ("conv_id", "section", "is_whole")},
        "piece": piece,
        "n_turns": len(turns),
        "text": transcript.text,
        "loss_spans": transcript.loss_spans,
        "attachments": transcript.attachments,
        "attachment_tokens": sum(
            attachment["tokens"] for attachment in transcript.attachments
        ),
    }


def _build_audit_row(conv_id: int, rows: Iterable[dict]) -> dict:
    turns_hasher = hashlib.sha256()
    loss_hasher = hashlib.sha256()
    totals = dict.fromkeys(
        ("n_turns", "loss_chars", "formatted_chars", "attachment_tokens"), 0
    )
    for row in rows:
        for role, content in parse_turns(row["text"]):
            turns_hasher.update(f"{role}\n{content}\n".encode())
            totals["n_turns"] += 1
        for span in row["loss_spans"]:
            loss_text = unescape(row["text"][span["start"] : span["end"]])
            loss_hasher.update(loss_text.encode())
            totals["loss_chars"] += len(loss_text)
        totals["formatted_chars"] += len(row["text"])
        totals["attachment_tokens"] += row["attachment_tokens"]
    digests = {
        "turns_sha256": turns_hasher.hexdigest(),
        "loss_sha256": loss_hasher.hexdigest(),
    }
    return {"conv_id": conv_id, **totals, **digests}


def _map_rows(
    rows: DataFrame, transform: Callable[[Iterable[dict]], Iterator[dict]], schema: str
) -> DataFrame:
    """Apply a generator function to the rows of each partition using `mapInArrow`."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = transform(row for batch in batches for row in batch.to_pylist())
        while chunk := list(itertools.islice(results, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return rows.mapInArrow(map_batches, schema)
