"""Chat training text from conversations of any number of speakers.

Every speaker in turn is the one to learn from: the dialogue is rendered with
that speaker as the assistant and all others as named users, and the mask marks
the stretches the loss applies to, which are the assistant's words and end mark.

A conversation is cut into parts by turn number, so that a very long one spreads
over many tasks.  Every part begins with the narrators' opening turns, those before
anybody else speaks.  A part's own text starts at `own_start`; these texts, in the
order of `part`, make up the whole dialogue.  Markers inside a text are escaped with a backslash, which
`original_text` takes out again.

Defined results: a null role speaks as "unknown" and a null text is an empty
turn.  Narrators, such as the system prompt, appear in every rendering and never
become the assistant; a conversation of narrators only gives no rows.  A row that
repeats another in all columns counts once.  Turns with equal numbers follow each
other by speaker and text, null numbers come first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
NARRATORS = ("system",)
PART_TURNS = 64


def escaped_text(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def original_text(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _speaker_name(role: Column) -> Column:
    """A name on one line; a missing or blank one is "unknown"."""
    name = F.trim(F.regexp_replace(F.coalesce(role, F.lit("")), r"[\s<>|]+", " "))
    return F.when(name == "", F.lit("unknown")).otherwise(name)


def _render(turns: Column, speaker: Column, narrators: tuple[str, ...]) -> Column:
    """Pieces of text, in order, with whether the loss applies to each."""

    def pieces(turn: Column) -> Column:
        own = turn["speaker"] == speaker
        head = (
            F.when(own, F.lit("assistant"))
            .when(turn["speaker"].isin(list(narrators)), turn["speaker"])
            .otherwise(F.concat(F.lit("user name="), turn["speaker"]))
        )
        return F.array(
            F.struct(F.concat(F.lit(START), head, F.lit("\n")).alias("text"), F.lit(False).alias("learn")),
            F.struct(F.concat(turn["text"], F.lit(END)).alias("text"), own.alias("learn")),
            F.struct(F.lit("\n").alias("text"), F.lit(False).alias("learn")),
        )

    return F.flatten(F.transform(turns, pieces))


def _learned_spans(pieces: Column) -> Column:
    """Start and end, in characters, of the pieces that the loss applies to."""
    empty = F.array().cast("array<struct<start:int,end:int>>")

    def add(acc: Column, piece: Column) -> Column:
        end = acc["at"] + F.length(piece["text"])
        span = F.array(F.struct(acc["at"].alias("start"), end.alias("end")))
        spans = F.when(piece["learn"], F.concat(acc["spans"], span)).otherwise(acc["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    return F.aggregate(pieces, F.struct(F.lit(0).alias("at"), empty.alias("spans")), add, lambda acc: acc["spans"])


def rotate_perspectives(
    conversations: DataFrame, narrators: tuple[str, ...] = NARRATORS, part_turns: int = PART_TURNS
) -> DataFrame:
    """One row per conversation, speaker and part: the rendered text and its loss mask as spans."""
    turns = conversations.select(
        "conv_id",
        "turn",
        F.coalesce(F.floor(F.col("turn") / part_turns), F.lit(0)).cast("long").alias("part"),
        _speaker_name(F.col("role")).alias("speaker"),
        escaped_text(F.coalesce("text", F.lit(""))).alias("text"),
    )
    parts = turns.groupBy("conv_id", "part").agg(
        F.sort_array(F.array_distinct(F.collect_list(F.struct("turn", "speaker", "text")))).alias("turns")
    )
    # Narrators' turns up to the first one of a speaker, with the part they stand in.
    order = F.struct("turn", "speaker", "text")
    narrated = F.col("speaker").isin(list(narrators))
    first = turns.where(~narrated).groupBy("conv_id").agg(F.min(order).alias("first")).withColumnRenamed("conv_id", "of")
    openings = (
        turns.where(narrated)
        .join(first, F.col("conv_id").eqNullSafe(F.col("of")))
        .where(order < F.col("first"))
        .groupBy(F.col("conv_id").alias("opened"))
        .agg(F.sort_array(F.collect_set(F.struct("turn", "speaker", "text", "part"))).alias("opening"))
    )
    parts = parts.join(openings, F.col("conv_id").eqNullSafe(F.col("opened")), "left")
    earlier = F.filter(F.coalesce("opening", F.array().cast("array<struct<turn:bigint,speaker:string,text:string,part:bigint>>")), lambda turn: turn["part"] < F.col("part"))
    speakers = (
        turns.where(~F.col("speaker").isin(list(narrators))).select(F.col("conv_id").alias("of"), "speaker").distinct()
    )
    return (
        parts.join(speakers, F.col("conv_id").eqNullSafe(F.col("of")))
        .select(
            "conv_id",
            "speaker",
            "part",
            F.size("turns").alias("n_turns"),
            _render(earlier, F.col("speaker"), narrators).alias("before"),
            _render(F.col("turns"), F.col("speaker"), narrators).alias("own"),
        )
        .withColumn("pieces", F.concat("before", "own"))
        .select(
            "conv_id",
            "speaker",
            "part",
            "n_turns",
            F.array_join(F.transform("pieces", lambda p: p["text"]), "").alias("text"),
            _learned_spans(F.col("pieces")).alias("loss_spans"),
            F.aggregate("before", F.lit(0), lambda n, p: n + F.length(p["text"])).alias("own_start"),
        )
    )


def chat_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation from the side of each of its speakers."""
    return rotate_perspectives(spark.read.parquet(f"{folder}/conversations.parquet"))
