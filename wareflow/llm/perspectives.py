"""Chat training examples that retell a dialogue from each participant's side.

For every participant of a conversation the whole dialogue is rendered once, with that speaker as
the assistant and the others as named users. The loss mask covers exactly what the assistant says.
Everything here is DataFrame functions. Conversations are cut into parts of bounded size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wareflow.llm import tasks
from wareflow.sources import tables

# Marks around a turn's header and after its text. The same strings inside a text are broken up by a
# space, so that no text can open or close a turn.
START, HEADER_END, END = "<|start|>", "<|header_end|>", "<|end|>"
ASSISTANT = "assistant"
USER = "user"
SYSTEM = "system"
UNKNOWN_SPEAKER = "unknown"


def _plain(text: Column) -> Column:
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|"), F.lit("< |"))


def render_perspectives(turns: DataFrame, part_turns: int = 64) -> DataFrame:
    """Render each conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) from every side.

    Returns one row per conversation, participant and part: ``conv_id``, ``speaker`` (who is the
    assistant here), ``part``, ``n_turns``, ``text`` and ``trained``, the character ranges (from, to,
    from 0, the end excluded) that the loss covers. Part k holds the turns numbered from
    k * ``part_turns`` on, so a conversation of any length is cut into pieces of bounded size. Every
    later part starts with the system turns of the first.

    The role names the speaker; system turns are shown to everyone and belong to nobody, so a
    conversation of these alone gives no rows. A null role is a speaker called ``unknown``, a null
    text is empty. Turns without a number have parts of their own, numbered -1, -2 and so on, of about
    ``part_turns`` turns in no order that means anything. Repeated rows count once. Rows without
    ``conv_id`` are conversations of one turn each.
    """
    # How many parts the unnumbered turns of a conversation need; a hash deals them out.
    turns = turns.select("conv_id", "turn", "role", "text")
    unnumbered = turns.where("turn is null and conv_id is not null")
    needed = unnumbered.groupBy("conv_id").agg(F.ceil(F.count(F.lit(1)) / part_turns).alias("parts"))
    turns = turns.where("turn is not null or conv_id is null").withColumn("parts", F.lit(1)).unionByName(unnumbered.join(needed, "conv_id"))
    loose = -1 - F.pmod(F.xxhash64("role", "text"), F.col("parts"))
    alone = F.when(F.col("conv_id").isNull(), F.xxhash64("turn", "role", "text"))
    said = turns.select(
        "conv_id",
        alone.alias("alone"),
        F.coalesce(F.floor(F.col("turn") / part_turns), loose).alias("part"),
        F.struct(F.col("turn"), F.coalesce("role", F.lit(UNKNOWN_SPEAKER)).alias("speaker"), _plain(F.col("text")).alias("text")).alias("said"),
    )
    parts = said.groupBy("conv_id", "alone", "part").agg(F.sort_array(F.collect_set("said")).alias("turns"))
    speakers = said.where(F.col("said.speaker") != SYSTEM).select("conv_id", "alone", "said.speaker").distinct()
    opening = said.where((F.col("said.speaker") == SYSTEM) & (F.col("part") == 0)).groupBy(F.col("conv_id").alias("opens"), F.col("alone").alias("opens_alone"))
    opening = opening.agg(F.sort_array(F.collect_set("said")).alias("opening"))
    opened = F.col("conv_id").eqNullSafe(F.col("opens")) & F.col("alone").eqNullSafe(F.col("opens_alone")) & (F.col("part") != 0)
    whole = F.concat(F.coalesce("opening", F.array().cast(parts.schema["turns"].dataType)), "turns").alias("turns")
    parts = parts.join(opening, opened, "left").select("conv_id", "alone", "part", whole)
    same = parts.conv_id.eqNullSafe(speakers.conv_id) & parts.alone.eqNullSafe(speakers.alone)
    sides = parts.join(speakers, same).select(parts.conv_id, "speaker", "part", "turns")

    def header(turn: Column) -> Column:
        role = (
            F.when(turn.speaker == F.col("speaker"), F.lit(ASSISTANT))
            .when(turn.speaker == SYSTEM, F.lit(SYSTEM))
            .otherwise(F.concat(F.lit(f"{USER} name="), _plain(turn.speaker)))
        )
        return F.concat(F.lit(START), role, F.lit(HEADER_END))

    pieces = F.transform(
        "turns",
        lambda turn: F.struct(
            header(turn).alias("header"),
            F.concat(turn.text, F.lit(END)).alias("body"),
            (turn.speaker == F.col("speaker")).alias("trained"),
        ),
    )
    no_ranges = F.array().cast("array<struct<from:int,to:int>>")

    def extend(state: Column, piece: Column) -> Column:
        start = state.length + F.length(piece.header)
        end = start + F.length(piece.body)
        found = F.array(F.struct(start.alias("from"), end.alias("to")))
        return F.struct(end.alias("length"), F.when(piece.trained, F.concat(state.ranges, found)).otherwise(state.ranges).alias("ranges"))

    start = F.struct(F.lit(0).alias("length"), no_ranges.alias("ranges"))
    return sides.withColumn("pieces", pieces).select(
        "conv_id",
        "speaker",
        "part",
        F.size("turns").alias("n_turns"),
        F.array_join(F.transform("pieces", lambda piece: F.concat(piece.header, piece.body)), "").alias("text"),
        F.aggregate("pieces", start, extend, lambda state: state.ranges).alias("trained"),
    )


def run_perspectives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Render every conversation from each participant's side."""
    tasks.configure(spark)
    return render_perspectives(tables.load(spark, tables_dir, "conversations"))
