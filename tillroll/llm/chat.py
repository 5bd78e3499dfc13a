"""Chat logs as training text with a loss mask.

A log is a sequence of events per conversation: whole messages, streamed deltas
that continue a message, edits and regenerations that replace a message and
everything after it. Folding the events in order leaves the final messages, which
are rendered with a turn template. Control strings inside texts are escaped
so that the output can be read back without loss.

All steps are DataFrame operations. The events of one conversation meet in one
task, because they become one text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
LINE = "<|nl|>"
REPLACING = ("message", "edit", "regenerate")


def escape(text: Column) -> Column:
    """One backslash more in each ``<|``, ``<\\|``, ``<\\\\|`` ...: no ``<|`` is left."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def final_messages(events: DataFrame) -> DataFrame:
    """``conv_id, turn, message, role, text``: what is left of each conversation, in order of ``message``.

    ``events`` has ``conv_id, seq, turn, kind, role, text``. In the order of
    ``seq``, a ``delta`` continues the latest message of its turn, however late it comes, or begins
    one if there is none; ``edit`` and ``regenerate`` replace their turn and drop all later ones; a
    ``message`` stands for itself, even if its turn has one already. Events with
    equal ``seq`` are ordered by turn, role and text, so the result is repeatable.
    Null texts are empty.
    """
    order = [F.col(c).asc_nulls_first() for c in ("seq", "turn", "role", "text")]
    ahead = Window.partitionBy("conv_id").orderBy(*(F.col(c).desc_nulls_last() for c in ("seq", "turn", "role", "text"))) \
        .rowsBetween(Window.unboundedPreceding, -1)
    in_turn = Window.partitionBy("conv_id", "turn").orderBy("piece").rowsBetween(Window.unboundedPreceding, 0)
    cut = F.min(F.when(F.col("kind").isin("edit", "regenerate"), F.col("turn"))).over(ahead)
    kept = events.withColumn("cut", cut).where(F.col("cut").isNull() | (F.col("turn") < F.col("cut")))
    pieces = kept.withColumn("piece", F.row_number().over(Window.partitionBy("conv_id").orderBy(*order))) \
        .withColumn("begun", F.sum(F.col("kind").isin(*REPLACING).cast("int")).over(in_turn))
    told = F.sort_array(F.collect_list(F.struct("piece", F.coalesce("text", F.lit("")).alias("text"))))
    return pieces.groupBy("conv_id", "turn", "begun").agg(
        F.min("piece").alias("message"), F.min_by("role", "piece").alias("role"),
        F.array_join(F.transform(told, lambda p: p["text"]), "").alias("text")).drop("begun")


def render(messages: DataFrame) -> DataFrame:
    """``conv_id, formatted, loss``: each conversation as text, with the spans to learn from.

    ``messages`` has ``conv_id, message, role, text``. ``loss`` lists start and length, in
    characters from 0, of every assistant text. A null role is an empty one.
    """
    role = F.replace(escape(F.coalesce("role", F.lit(""))), F.lit("\n"), F.lit(LINE))
    parts = messages.select(
        "conv_id", "message", F.concat(F.lit(START), role, F.lit("\n")).alias("head"),
        escape(F.coalesce("text", F.lit(""))).alias("body"),
        F.coalesce(F.col("role") == "assistant", F.lit(False)).alias("learn"))
    parts = parts.withColumns({"start": F.length("head"), "size": F.length("body")})
    turns = F.sort_array(F.collect_list(F.struct("message", "head", "body", "learn", "start", "size")))
    behind = F.lit(len(END) + 1)
    walked = F.aggregate(
        "turns", F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("loss")),
        lambda done, t: F.struct(
            (done["at"] + t["start"] + t["size"] + behind).alias("at"),
            F.when(t["learn"], F.concat(done["loss"], F.array(F.struct(
                (done["at"] + t["start"]).alias("start"), t["size"].alias("length"))))).otherwise(done["loss"]).alias("loss")),
        lambda done: done["loss"])
    text = F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(END + "\n"))), "")
    return parts.groupBy("conv_id").agg(turns.alias("turns")) \
        .select("conv_id", text.alias("formatted"), walked.alias("loss"))


def read_back(formatted: Column) -> Column:
    """The ``role`` and ``text`` of every turn in a formatted conversation."""
    parts = F.split(formatted, r"<\|im_start\|>")
    turns = F.slice(parts, F.lit(2), F.size(parts))
    return F.transform(turns, lambda t: F.struct(
        unescape(F.replace(F.substring_index(t, "\n", 1), F.lit(LINE), F.lit("\n"))).alias("role"),
        unescape(F.substring_index(F.substr(t, F.instr(t, "\n") + 1), END, 1)).alias("text")))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Formats conversations given as ``conv_id, turn, role, text`` and digests what is read back."""
    events = conversations.select("conv_id", F.col("turn").alias("seq"), "turn", F.lit("message").alias("kind"), "role", "text")
    done = render(final_messages(events)).withColumn("turns", read_back(F.col("formatted"))) \
        .withColumn("learned", F.array_join(F.transform("loss", lambda s: unescape(
            F.substr("formatted", s["start"] + 1, s["length"]))), ""))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return done.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2(F.col("learned"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
