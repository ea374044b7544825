"""Render a conversation once per participant, as if that participant were the assistant."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.llm.tables import read

START, END = "<|im_start|>", "<|im_end|>"
SYSTEM = "system"
#: Turns of the parts before with which a later part of a split conversation begins.
CONTEXT_TURNS = 16


def _name(role: Column) -> Column:
    """A speaker's name as the template can hold it; different roles keep different names."""
    role = F.coalesce(role, F.lit("unknown"))
    return F.when(role.rlike(r"^[\p{L}\p{N}_-]+$"), role).otherwise(F.url_encode(role))


def _head(speaker: Column, self_: Column) -> Column:
    return (F.when(speaker == SYSTEM, F.lit(f"{START}{SYSTEM}\n"))
            .when(speaker == self_, F.lit(f"{START}assistant\n"))
            .otherwise(F.concat(F.lit(f"{START}user name="), speaker, F.lit("\n"))))


def _parts(conversations: DataFrame, size: int) -> DataFrame:
    """Cut the turns after every ``size`` of them, and begin each later part with the system turns so far and the turns
    just before it."""
    parts = conversations.withColumn("part", F.explode(F.sequence(F.lit(0), F.floor((F.size("turns") - 1) / size).cast("int"))))
    before = F.col("part") * size
    near = F.least(before, F.lit(CONTEXT_TURNS))
    context = F.concat(F.filter(F.slice("turns", 1, before - near), lambda t: t["speaker"] == SYSTEM),
                       F.slice("turns", before - near + 1, near))
    return parts.select("conversation", "part", context.alias("context"), F.slice("turns", before + 1, size).alias("turns"))


def rotate_perspectives(turns: DataFrame, conversation_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                        text_col: str = "text", part_turns: int | None = None) -> DataFrame:
    """One row per conversation and participant: the whole dialogue as that participant's assistant training text.

    The participant's turns are the assistant's, all others' are named users', and system turns stay system turns; they
    are no participants. ``trained`` has the places (start, end) in ``text`` in code points, end excluded, of the
    participant's words with their end mark: only they count in training.

    A conversation must fit a row. With ``part_turns``, longer ones are cut after every so many turns into parts numbered
    from 0, with a row for each participant who speaks in a part. Later parts begin with all system turns so far and the
    last CONTEXT_TURNS turns before, which count neither in training nor in ``n_turns``.

    Turns without a number come last; turns with the same number go by role and text. Rows repeated in full count once. A
    null text is empty, a null role is called unknown. Names with other characters than letters, digits, _ and - are
    written as in a web address; template marks in a text are broken up. An empty table gives an empty result.
    """
    said = turns.select(
        F.col(conversation_col).alias("conversation"), F.col(turn_col).alias("turn"), _name(F.col(role_col)).alias("speaker"),
        F.regexp_replace(F.coalesce(text_col, F.lit("")), r"<\|(im_start|im_end)\|>", "< |$1| >").alias("text")).distinct()
    in_order = F.array_sort(F.collect_list(F.struct(F.col("turn").isNull().alias("last"), "turn", "speaker", "text")))
    conversations = said.groupBy("conversation").agg(in_order.alias("turns"))
    parts = (_parts(conversations, part_turns) if part_turns else
             conversations.select("conversation", F.lit(0).alias("part"), F.slice("turns", 1, 0).alias("context"), "turns"))
    speakers = F.array_distinct(F.transform("turns", lambda t: t["speaker"]))
    views = parts.withColumn("participant", F.explode(F.filter(speakers, lambda s: s != SYSTEM))).select(
        "conversation", "part", "participant", F.size("turns").alias("n_turns"), F.concat(
            F.transform("context", lambda t: t.withField("context", F.lit(True))),
            F.transform("turns", lambda t: t.withField("context", F.lit(False)))).alias("turns"))

    def written(t: Column) -> Column:
        return F.concat(_head(t["speaker"], F.col("participant")), t["text"], F.lit(f"{END}\n"))

    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def add(seen: Column, t: Column) -> Column:
        start = seen["at"] + F.length(_head(t["speaker"], F.col("participant")))
        end = start + F.length(t["text"]) + len(END)
        own = F.when((t["speaker"] == F.col("participant")) & ~t["context"], F.array(F.struct(start.alias("start"), end.alias("end"))))
        none = F.array().cast("array<struct<start:int,end:int>>")
        return F.struct((end + 1).alias("at"), F.concat(seen["spans"], F.coalesce(own, none)).alias("spans"))
    return views.select(
        F.col("conversation").alias(conversation_col), "part", "participant", "n_turns",
        F.array_join(F.transform("turns", written), "").alias("text"),
        F.aggregate("turns", begin, add, lambda seen: seen["spans"]).alias("trained"))


def conversation_perspectives(spark: SparkSession, root: str) -> DataFrame:
    """Every conversation from the perspective of each of its participants."""
    return rotate_perspectives(read(spark, root, "conversations"))
