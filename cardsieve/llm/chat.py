"""Turning dialogues of any number of speakers into training examples, one per participant.

In a participant's example, that participant is the assistant, everyone else is a user with a
name, and only what the assistant says is trained on. Only built-in functions are used.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode_outer,
    expr,
    isnull,
    length,
    lit,
    octet_length,
    replace,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

from cardsieve.operators.joins import lookup_join
from cardsieve.operators.ranking import add_running_totals

SYSTEM_SPEAKER = "system"
UNKNOWN_SPEAKER = "unknown"
PART_BYTES = 1 << 18

# Every turn counts this much beyond its text and name, which bounds the turns of a part.
_TURN_BYTES = 64
# Parts are large rows, so few of one conversation are enough for a task.
_PARTS_PER_SALT = 64
_SPANS_TYPE = "array<struct<start: int, end: int>>"


class ChatTemplate(NamedTuple):
    """The markup around the turns, ChatML by default. ``%s`` stands for a user's name."""

    system: str = "<|im_start|>system\n"
    user: str = "<|im_start|>user name=%s\n"
    assistant: str = "<|im_start|>assistant\n"
    end_of_turn: str = "<|im_end|>"
    separator: str = "\n"


def rotate_perspectives(
    turns: DataFrame,
    speaker: str = "role",
    template: ChatTemplate = ChatTemplate(),
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, a speaker and ``text`` from each speaker's side.

    The result has ``conv_id``, ``part``, ``perspective``, the rendered ``text``, the ``roles`` and
    the ``turn_mask`` with an entry per turn, and ``loss_spans``: the characters to train on,
    counted from 0 and with exclusive ends. A span covers what the assistant says and its end of
    turn. Spans come from lengths, so markup inside a text cannot move them.

    A new part starts at the first turn after each ``part_bytes`` of a conversation; most
    conversations are the single part 0. Every part is rendered for every participant of the
    conversation, so a perspective's parts, joined in order, are the whole dialogue. Spans count
    from the start of their part, and a part in which the participant is silent has none.

    The speaker 'system' stays the system, and a null speaker is a user named 'unknown'. A
    conversation with only such speakers is rendered once, with a null perspective. Null turn
    numbers come last, ties go by speaker and text, repeated rows are all rendered, and null
    conversation ids form one conversation. Other columns are ignored.
    """
    said = struct(
        isnull("turn").alias("unnumbered"),
        "turn",
        col(speaker).cast("string").alias("speaker"),
        coalesce(col("text").cast("string"), lit("")).alias("text"),
    )
    # As a struct, a null id joins like any other.
    rows = turns.select(struct("conv_id").alias("conversation"), said.alias("said"))
    rendered = transform(
        "dialogue", lambda turn: _render_turn(turn, col("perspective"), template)
    )
    return (
        _explode_perspectives(*_split_conversations(rows, part_bytes))
        .select("conversation.conv_id", "part", "perspective", rendered.alias("blocks"))
        .select(
            "conv_id",
            "part",
            "perspective",
            array_join("blocks.text", "").alias("text"),
            col("blocks.role").alias("roles"),
            transform("blocks.role", lambda role: role == "assistant").alias(
                "turn_mask"
            ),
            _loss_spans(col("blocks"), template).alias("loss_spans"),
        )
    )


def _split_conversations(
    rows: DataFrame, part_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """The turns of short and of long conversations, with ``part``. Only the long are sorted."""
    size = octet_length(concat_ws("", "said.speaker", "said.text")) + _TURN_BYTES
    sized = rows.withColumn("size", size)
    totals = sized.groupBy("conversation").agg(F.sum("size").alias("total"))
    too_long = totals.filter(col("total") > part_bytes)
    marked = lookup_join(sized, too_long, "conversation", spread_by="said", how="left")
    cut = add_running_totals(
        marked.filter("total IS NOT NULL"), ["conversation"], "said", ["size"]
    )
    part = expr(f"(size_running - size) div {part_bytes}")
    whole = marked.filter("total IS NULL").select(
        "conversation", "said", lit(0).alias("part")
    )
    return whole, cut.select("conversation", "said", part.alias("part"))


def _explode_perspectives(whole: DataFrame, cut: DataFrame) -> DataFrame:
    """Each part's ``dialogue``, once for every ``perspective`` of its whole conversation."""
    dialogue = sort_array(collect_list("said")).alias("dialogue")
    short, long = (
        turns.groupBy("conversation", "part").agg(dialogue) for turns in (whole, cut)
    )
    own = F.filter(
        array_distinct("dialogue.speaker"), lambda name: name != SYSTEM_SPEAKER
    )
    speakers = cut.select("conversation", col("said.speaker").alias("perspective"))
    participants = speakers.filter(col("perspective") != SYSTEM_SPEAKER).distinct()
    shared = lookup_join(
        long,
        participants,
        "conversation",
        "part",
        how="left",
        rows_per_salt=_PARTS_PER_SALT,
    )
    return short.withColumn("perspective", explode_outer(own)).unionByName(shared)


def _render_turn(turn: Column, perspective: Column, template: ChatTemplate) -> Column:
    """A turn's ``role``, its ``text`` with markup, and the length of its ``header``."""
    role = (
        when(turn["speaker"] == SYSTEM_SPEAKER, "system")
        .when(turn["speaker"] == perspective, "assistant")
        .otherwise("user")
    )
    name = translate(coalesce(turn["speaker"], lit(UNKNOWN_SPEAKER)), "\r\n", "  ")
    header = (
        when(role == "system", template.system)
        .when(role == "assistant", template.assistant)
        .otherwise(replace(lit(template.user), lit("%s"), name))
    )
    text = concat(header, turn["text"], lit(template.end_of_turn + template.separator))
    return struct(
        role.alias("role"), text.alias("text"), length(header).alias("header")
    )


def _loss_spans(blocks: Column, template: ChatTemplate) -> Column:
    def add_block(so_far: Column, block: Column) -> Column:
        end = so_far["length"] + length(block["text"])
        span = struct(
            (so_far["length"] + block["header"]).alias("start"),
            (end - len(template.separator)).alias("end"),
        )
        spans = when(block["role"] == "assistant", array_append(so_far["spans"], span))
        return struct(
            end.alias("length"), spans.otherwise(so_far["spans"]).alias("spans")
        )

    nothing = struct(lit(0).alias("length"), array().cast(_SPANS_TYPE).alias("spans"))
    return aggregate(blocks, nothing, add_block)["spans"]
