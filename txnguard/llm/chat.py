"""Chat training texts from the view of every participant."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def _plain(text: Column) -> Column:
    """The text with spaces in strings that would begin or end a turn, so that they stay text."""
    return F.regexp_replace(text, r"<\|(im_start|im_end)\|>", "<| $1 |>")


def rotate_perspectives(turns: DataFrame, setting: str = "system", part_turns: int = 256) -> DataFrame:
    """``conv_id, part, speaker, n_turns, segments, text``: each dialogue once per participant.

    ``turns`` has ``conv_id, turn, role, text``. In each rendering one speaker is the assistant and the
    others are named users; ``setting`` turns stay instructions and have no rendering of their own.
    ``segments`` are pieces of ``text`` with ``trained``: true for what the assistant says, with
    its end mark. Turns are ordered by number, then role and text; exact repeats count once.
    Turn marks in a text or role are written with spaces, and line ends in a role as spaces.
    A dialogue is cut into parts of ``part_turns`` turn numbers, so a very long one never has to
    fit one task. Every speaker of the dialogue has a rendering of each part, and a part begins
    with the ``setting`` turns of earlier parts, which ``n_turns`` counts too. A null
    role is the speaker ``unknown``, a null text is empty and a null turn is turn 0.
    """
    rows = turns.select(
        "conv_id", F.coalesce(F.col("turn").cast("long"), F.lit(0)).alias("turn"),
        F.regexp_replace(_plain(F.coalesce("role", F.lit("unknown"))), r"[\r\n]", " ").alias("role"),
        _plain(F.coalesce("text", F.lit(""))).alias("text")).distinct()
    turn = F.struct("turn", "role", "text")
    parts = (rows.groupBy("conv_id", F.floor(F.col("turn") / part_turns).alias("part"))
             .agg(F.array_sort(F.collect_list(turn)).alias("own_turns")))
    dialogues = rows.groupBy(F.col("conv_id").alias("dialogue")).agg(
        F.array_sort(F.collect_set(F.when(F.col("role") != setting, F.col("role")))).alias("speakers"),
        F.array_sort(F.collect_list(F.when(F.col("role") == setting, turn))).alias("settings"))
    earlier = F.filter("settings", lambda x: F.floor(x["turn"] / part_turns) < F.col("part"))
    views = (parts.join(dialogues, F.col("conv_id").eqNullSafe(F.col("dialogue")))
             .select("conv_id", "part", F.concat(earlier, "own_turns").alias("turns"), F.explode("speakers").alias("speaker")))

    def render(turn):
        own = turn["role"] == F.col("speaker")
        head = F.when(own, "assistant").when(turn["role"] == setting, "system").otherwise(F.concat(F.lit("user name="), turn["role"]))
        return F.array(
            F.struct(F.concat(F.lit("<|im_start|>"), head, F.lit("\n")).alias("text"), F.lit(False).alias("trained")),
            F.struct(F.concat(turn["text"], F.lit("<|im_end|>\n")).alias("text"), own.alias("trained")))

    segments = views.withColumn("segments", F.flatten(F.transform("turns", render)))
    return segments.select("conv_id", "part", "speaker", F.size("turns").alias("n_turns"), "segments",
                           F.array_join(F.transform("segments", lambda x: x["text"]), "").alias("text"))
