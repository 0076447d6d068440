"""Convert multi-speaker conversations into chat samples from each speaker's perspective."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siltbed.llm import arrays
from siltbed.llm.cluster import (
    CheckpointStore,
    column,
    distribute_package,
    with_exclusive_prefix_sum,
)
from siltbed.llm.tokens import BYTES_PER_BATCH, Encoder
from siltbed.metadata import broadcast_if_small

_TURN_COLUMNS = ["conv_id", "is_unnumbered", "turn", "speaker", "text"]


@dataclass(frozen=True)
class ChatTemplate:
    """Message headers and delimiters, defaulting to ChatML. ``%s`` is the speaker's name."""

    system: str = "<|im_start|>system\n"
    assistant: str = "<|im_start|>assistant\n"
    user: str = "<|im_start|>user name=%s\n"
    end: str = "<|im_end|>"
    separator: str = "\n"


def rotate_perspectives(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_sample: int = 256,
    system_speaker: str = "system",
    id_col: str = "conv_id",
    turn_col: str = "turn",
    speaker_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Render each conversation once per participant as assistant, with the others as named users.

    Returns ``conv_id``, ``part``, ``speaker``, ``n_turns``, ``text`` and ``loss_spans``: the
    half-open code point ranges of the speaker's replies, including end markers. The system speaker
    is not a participant and is never trained on. Conversations longer than ``turns_per_sample``
    turns are split into parts, numbered from 0, so no row or task has to hold one in full. Each
    part starts with its context: all earlier system turns and the preceding ``turns_per_sample``
    turns. Context counts towards ``n_turns`` but has no loss spans, so each reply is trained on once.

    Null text is treated as empty, a null or blank speaker becomes ``unknown``, and null turn numbers
    sort last. Ties are broken by speaker and text, and duplicate rows are all rendered. Rows with a
    null conversation id are dropped, as are extra columns. In header names, characters other than
    letters, digits, dots and hyphens become ``_``. Invalid UTF-8 in the text becomes U+FFFD.
    """
    speaker = F.nullif(F.trim(column(speaker_col).cast("string")), F.lit(""))
    turns = turns.select(
        column(id_col),
        column(turn_col).isNull(),
        column(turn_col),
        F.coalesce(speaker, F.lit("unknown")),
        F.coalesce(F.make_valid_utf8(column(text_col).cast("string")), F.lit("")),
    )
    turns = turns.toDF(*_TURN_COLUMNS).where("conv_id IS NOT NULL")

    checkpoints = CheckpointStore(turns.sparkSession, "dialogues")
    turn_counts = turns.groupBy("conv_id").count()
    long_ids = checkpoints.save(
        turn_counts.where(F.col("count") > turns_per_sample).select("conv_id")
    )
    long_ids = broadcast_if_small(long_ids, long_ids.count())
    long_turns = checkpoints.save(
        turns.join(long_ids, "conv_id", "left_semi").groupBy(_TURN_COLUMNS).count()
    )
    participants = checkpoints.save(long_turns.select("conv_id", "speaker").distinct())

    parts = (
        turns.join(long_ids, "conv_id", "left_anti")
        .withColumns({"part": F.lit(0), "is_new": F.lit(True)})
        .unionByName(
            _split_into_parts(long_turns, turns_per_sample, system_speaker, checkpoints)
        )
        .groupBy("conv_id", "part")
        .agg(
            F.sort_array(F.collect_list(F.struct(*_TURN_COLUMNS[1:], "is_new"))).alias(
                "turns"
            )
        )
    )
    # Participants in a long conversation may not speak in every part.
    speakers_expr = "if(speaker IS NULL, array_distinct(turns.speaker), array(speaker))"
    perspectives = (
        parts.join(
            broadcast_if_small(participants, participants.count()), "conv_id", "left"
        )
        .selectExpr("conv_id", "part", "turns", f"explode({speakers_expr}) AS speaker")
        .where(F.col("speaker") != system_speaker)
    )
    return _apply_chat_template(perspectives, template, system_speaker)


def with_token_masks(samples: DataFrame, encoder: Encoder) -> DataFrame:
    """Add ``input_ids`` and an equal-length ``loss_mask`` to :func:`rotate_perspectives` samples.

    Text is split at loss span boundaries and each segment is tokenized separately, so no token
    straddles a header and a reply, and a reply gets the ids a model would generate after its
    header. No EOS token is added because the template already terminates each message. All rows
    and other columns are preserved; existing ``input_ids`` and ``loss_mask`` columns are replaced.
    """
    distribute_package(samples.sparkSession)
    samples = samples.drop("input_ids", "loss_mask")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches_by_bytes(batches, "text", BYTES_PER_BATCH):
            segments = []
            is_trained = []
            segment_offsets = [0]
            for text, spans in zip(
                batch["text"].to_pylist(), batch["loss_spans"].to_pylist()
            ):
                bounds = [
                    0,
                    *(bound for span in spans for bound in span.values()),
                    len(text),
                ]
                segments += [text[start:end] for start, end in pairwise(bounds)]
                is_trained += [False, True] * len(spans) + [False]
                segment_offsets.append(len(segments))
            ids, offsets = encoder.without_ends(pa.array(segments, pa.string()))
            mask = np.repeat(is_trained, np.diff(offsets))
            row_offsets = offsets[segment_offsets].astype(np.int32)
            for name, values in (
                ("input_ids", ids.astype(np.int32)),
                ("loss_mask", mask),
            ):
                batch = batch.append_column(
                    name, pa.ListArray.from_arrays(row_offsets, values)
                )
            yield batch

    # Spark cannot pass a task columns whose names need quoting, so alias the others by position.
    names = samples.columns
    input_cols = ("text", "loss_spans")
    aliased = samples.toDF(
        *(name if name in input_cols else f"_{i}" for i, name in enumerate(names))
    )
    added_ddl = "input_ids ARRAY<INT>, loss_mask ARRAY<BOOLEAN>"
    tokenized = aliased.mapInArrow(
        encode, f"{aliased.schema.toNullable().toDDL()}, {added_ddl}"
    )
    return tokenized.toDF(*names, "input_ids", "loss_mask")


def _split_into_parts(
    counted_turns: DataFrame,
    turns_per_sample: int,
    system_speaker: str,
    checkpoints: CheckpointStore,
) -> DataFrame:
    """Assign each turn to its own ``part`` (``is_new``) and to later parts using it as context."""
    indexed = with_exclusive_prefix_sum(
        counted_turns, _TURN_COLUMNS, "count", "place", checkpoints
    )
    bounds = indexed.groupBy("conv_id").agg(
        F.min("place").alias("first"),
        F.expr(f"(sum(count) - 1) DIV {turns_per_sample} AS last_part"),
    )
    is_system = F.col("speaker") == system_speaker
    end_part = F.when(is_system, F.col("last_part")).otherwise(
        F.expr("least(home + 1, last_part)")
    )
    return (
        indexed.join(broadcast_if_small(bounds), "conv_id")
        .selectExpr(
            "*", "explode(sequence(place - first, place - first + count - 1)) AS number"
        )
        .selectExpr("*", f"number DIV {turns_per_sample} AS home")
        .withColumn("part", F.explode(F.sequence("home", end_part)))
        .selectExpr(*_TURN_COLUMNS, "part", "part = home AS is_new")
    )


def _apply_chat_template(
    perspectives: DataFrame, template: ChatTemplate, system_speaker: str
) -> DataFrame:
    def build_message(turn: Column) -> Column:
        is_assistant = turn["speaker"] == F.col("speaker")
        name = F.regexp_replace(turn["speaker"], r"[^\p{L}\p{N}.-]", "_")
        header = (
            F.when(is_assistant, template.assistant)
            .when(turn["speaker"] == system_speaker, template.system)
            .otherwise(F.format_string(template.user, name))
        )
        body = F.concat(turn["text"], F.lit(template.end))
        is_trained = (is_assistant & turn["is_new"]).alias("is_trained")
        return F.struct(is_trained, header.alias("header"), body.alias("body"))

    def accumulate_spans(acc: Column, message: Column) -> Column:
        start = acc["at"] + F.length(message["header"])
        end = start + F.length(message["body"])
        appended = F.array_append(
            acc["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(message["is_trained"], appended).otherwise(acc["spans"])
        return F.struct(
            (end + len(template.separator)).alias("at"), spans.alias("spans")
        )

    def render_message(message: Column) -> Column:
        return F.concat(message["header"], message["body"], F.lit(template.separator))

    initial_acc = "CAST((0, array()) AS STRUCT<at: INT, spans: ARRAY<STRUCT<start: INT, end: INT>>>)"
    return perspectives.withColumn(
        "messages", F.transform("turns", build_message)
    ).select(
        "conv_id",
        "part",
        "speaker",
        F.size("messages").alias("n_turns"),
        F.array_join(F.transform("messages", render_message), "").alias("text"),
        F.aggregate("messages", F.expr(initial_acc), accumulate_spans)["spans"].alias(
            "loss_spans"
        ),
    )
