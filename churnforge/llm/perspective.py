"""Chat formatting for many speakers: one rendering of the dialogue for each participant's point of view."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"


def without_marks(text: Column) -> Column:
    """Text in which nothing reads as a mark: ``<|`` becomes ``<\\|``. Each ``<``, backslashes, ``|`` gets one backslash more, so
    taking one away restores the text."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def rotate_perspectives(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", speaker: str = "role",
                        text: str = "text", narrators: tuple[str, ...] = ("system",), turns_per_part: int = 64) -> DataFrame:
    """Render every dialogue once for each participant, who speaks as ``assistant`` while all others are named users.

    Returns conv_id, perspective, part, n_turns, rendered, and mask: the ``[start, end)`` character spans of
    ``rendered`` to train on, which are the participant's own messages with their end mark. Speakers in ``narrators``
    are rendered under their own role and get no perspective.

    Long dialogues come in parts of ``turns_per_part`` turn numbers, so no row grows with the dialogue; each part is
    rendered for every participant of the whole dialogue. Repeated rows count once; different messages with one turn
    number are ordered by speaker, then text. A null speaker is ``unknown``, a null text is empty. Marks that a text or name
    holds itself are escaped, and line breaks in names become spaces, so that no message can pose as another turn. Rows without a
    conversation or turn number have no place in a dialogue and are left out. Other columns are ignored.
    """
    rows = turns.select(
        F.col(conversation).alias("conv_id"), F.col(turn).cast("long").alias("turn"),
        F.coalesce(F.col(speaker), F.lit("unknown")).alias("speaker"), F.coalesce(F.col(text), F.lit("")).alias("text"),
    ).where("conv_id IS NOT NULL AND turn IS NOT NULL").withColumn("part", F.floor(F.col("turn") / turns_per_part))
    messages = rows.groupBy("conv_id", "part").agg(F.sort_array(F.collect_set(F.struct("turn", "speaker", "text"))).alias("messages"))
    views = rows.where(~F.col("speaker").isin(*narrators)).select("conv_id", F.col("speaker").alias("perspective")).distinct()
    view = F.col("perspective")

    def rendered(m: Column) -> Column:
        role = F.when(m["speaker"] == view, "assistant").when(m["speaker"].isin(*narrators), m["speaker"]).otherwise(
            F.concat(F.lit("user name="), without_marks(F.regexp_replace(m["speaker"], r"[\r\n]+", " "))))
        return F.struct((m["speaker"] == view).alias("own"), F.concat(F.lit(START), role, F.lit("\n")).alias("head"),
                        F.concat(without_marks(m["text"]), F.lit(END)).alias("body"))

    def advance(state: Column, p: Column) -> Column:
        begin = state["at"] + F.length(p["head"])
        end = begin + F.length(p["body"])
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(p["own"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    none = F.lit(None).cast("array<struct<start:int,end:int>>")
    start = F.struct(F.lit(0).alias("at"), F.coalesce(none, F.array().cast("array<struct<start:int,end:int>>")).alias("spans"))
    return messages.join(views, "conv_id").withColumn("pieces", F.transform("messages", rendered)).select(
        "conv_id", "perspective", "part", F.size("pieces").alias("n_turns"),
        F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"])), "").alias("rendered"),
        F.aggregate("pieces", start, advance)["spans"].alias("mask"))
