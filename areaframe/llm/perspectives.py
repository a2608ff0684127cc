"""Chat formatting: a dialogue of several parties from the perspective of each.

For every participant the dialogue is rendered with that speaker as the assistant and all others
as users with their names, and masks mark what a model is to learn: the assistant's own turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areaframe.llm.line_frequency import let
from areaframe.llm.written import written

#: Turns that one row renders; longer dialogues go on in further rows.
TURNS = 128
INSTRUCTIONS = "system"


def _opening(role: Column, name: Column) -> Column:
    named = F.when(role == "user", F.concat(F.lit(" name="), name)).otherwise(F.lit(""))
    return F.concat(F.lit("<|im_start|>"), role, named, F.lit("\n"))


def _messages(turns: Column, perspective: Column) -> Column:
    def message(turn: Column) -> Column:
        role = (
            F.when(turn["speaker"] == INSTRUCTIONS, INSTRUCTIONS).when(turn["speaker"] == perspective, "assistant").otherwise("user")
        )
        return F.struct(
            role.alias("role"), turn["speaker"].alias("name"), turn["text"].alias("content"), (role == "assistant").alias("learn")
        )

    return F.transform(turns, message)


def _rendered(messages: Column) -> Column:
    """(text, spans): the turns in ChatML, and where (from, to) its characters are to be learnt.

    A span covers an assistant's content and the mark that ends the turn.
    """
    closing = "<|im_end|>"
    pieces = F.transform(
        messages,
        lambda m: F.struct(
            _opening(m["role"], m["name"]).alias("opening"), F.concat(m["content"], F.lit(closing)).alias("body"), m["learn"].alias("learn")
        ),
    )

    def spans(p: Column) -> Column:
        start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<from:int,to:int>>").alias("spans"))

        def walk(state: Column, piece: Column) -> Column:
            begin = state["at"] + F.length(piece["opening"])
            end = begin + F.length(piece["body"])
            span = F.array(F.struct(begin.alias("from"), end.alias("to")))
            return F.struct((end + 1).alias("at"), F.when(piece["learn"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

        text = F.array_join(F.transform(p, lambda x: F.concat(x["opening"], x["body"], F.lit("\n"))), "")
        return F.struct(text.alias("text"), F.aggregate(p, start, walk)["spans"].alias("spans"))

    return let(pieces, spans)


def rotate_perspectives(
    turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", speaker: str = "role", text: str = "text"
) -> DataFrame:
    """(conversation, perspective, part, slice, shared_turn, messages, text, spans): every dialogue once per participant.

    Participants are all speakers but the one named system, whose turns are instructions to any
    of them. Rows hold ``TURNS`` turn numbers each, in order, so no dialogue is gathered whole.
    A null speaker is the participant "unknown", a null text is empty; a null turn comes first,
    and null conversations are one. Repeated rows count once; different turns of one number are
    ordered by speaker and text. A dialogue of instructions alone has no perspective.

    Turns of one number, or of none, have no order among themselves. Where more than ``TURNS`` rows
    share one, they are dealt into slices, numbered from 1, of about ``TURNS`` each, and shared_turn
    names the number; slice is 0 for all others. So turns that lost their number or conversation never meet in one row, however many.
    """
    who = F.coalesce(F.col(speaker), F.lit("unknown"))
    rows = turns.select(
        F.col(conversation).alias("conversation"),
        F.floor(F.coalesce(F.col(turn), F.lit(0)) / TURNS).alias("part"),
        F.struct(F.col(turn).alias("turn"), who.alias("speaker"), F.coalesce(F.col(text), F.lit("")).alias("text")).alias("turn"),
    )
    number = F.col("turn.turn")
    crowds = (
        rows.groupBy("conversation", number.alias("number"))
        .agg(F.count("*").alias("rows"))
        .where(F.col("rows") > TURNS)
        .select(F.col("conversation").alias("__of"), F.col("number").alias("__number"), F.ceil(F.col("rows") / TURNS).alias("slices"))
    )
    crowds = written(crowds, "crowded-turns")
    same = F.col("conversation").eqNullSafe(F.col("__of")) & number.eqNullSafe(F.col("__number"))
    dealt = F.coalesce(F.pmod(F.xxhash64("turn"), F.col("slices")) + 1, F.lit(0))
    sliced = rows.join(crowds, same, "left").select("conversation", "part", dealt.alias("slice"), F.col("turn"))
    parties = (
        rows.where(F.col("turn.speaker") != INSTRUCTIONS)
        .select(F.col("conversation").alias("__conversation"), F.col("turn.speaker").alias("perspective"))
        .distinct()
    )
    # A crowded number is a part of its own, apart from the numbers around it.
    apart = F.when(F.col("slice") > 0, F.col("turn.turn"))
    parts = sliced.groupBy("conversation", "part", "slice", apart.alias("shared_turn")).agg(F.sort_array(F.collect_set("turn")).alias("turns"))
    columns = ["perspective", "part", "slice", "shared_turn", "messages", "rendered.text", "rendered.spans"]
    return (
        parts.join(parties, F.col("conversation").eqNullSafe(F.col("__conversation")))
        .withColumn("messages", _messages(F.col("turns"), F.col("perspective")))
        .withColumn("rendered", _rendered(F.col("messages")))
        .select(F.col("conversation").alias(conversation), *columns)
    )


def conversation_perspectives(spark, tables_dir: str) -> DataFrame:
    """Every conversation from each participant's perspective, ready for training with masks."""
    turns = spark.read.parquet(f"{tables_dir}/conversations.parquet")
    return rotate_perspectives(turns).drop("messages")
