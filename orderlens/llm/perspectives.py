"""Chat formatting with every participant in turn as the assistant.

A dialogue of several people gives one training text for each of them: that speaker's
messages are the assistant's, the others are named users, and a mask marks the
characters to learn from, i.e. the speaker's messages with their end mark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PART_TURNS = 64  # turns rendered in one text; longer dialogues continue in the next part


def perspectives(messages: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """Render each conversation once for every participant.

    `messages` needs conv_id, turn, role and text; other columns are ignored.  The role
    names the speaker; `system` messages set the scene and have no perspective.

    Returns conv_id, speaker, part (PART_TURNS turns each, counted from turn 0; parts in
    order make up the dialogue; each later one starts with the system messages of the first,
    which set its scene too), n_messages, text, and mask: (start, end) in characters,
    the end exclusive, of what the speaker says.  Messages of one turn are ordered by role
    and text; those without a turn come last, in a part of their own.  A null role is the
    speaker `unknown`; a null text is an empty message.  Repeated rows are repeated messages.
    Marks inside a text or a role are broken up by a blank, so no message can pose as another.
    """
    named = F.lower(F.trim(F.coalesce("role", F.lit("unknown"))))
    role = F.regexp_replace(F.regexp_replace(named, r"<\|", "< |"), r"\|>", "| >")
    said = messages.select(
        "conv_id", "turn", F.when(role == "", "unknown").otherwise(role).alias("role"),
        F.regexp_replace(F.coalesce("text", F.lit("")), r"<\|", "< |").alias("said"),
        F.coalesce(F.floor(F.col("turn") / part_turns), F.lit(-1)).cast("long").alias("part"), F.lit(False).alias("scene"),
    )
    # Messages meet the speakers by part, so a conversation of any length is spread over many tasks.
    speakers = said.filter("role <> 'system'").select("conv_id", F.col("role").alias("speaker")).distinct()
    parts = said.select(F.col("conv_id").alias("conv"), F.col("part").alias("of_part")).distinct()
    scenes = said.filter("role = 'system' and part = 0").join(
        parts.filter("of_part <> 0"), F.col("conv_id").eqNullSafe(F.col("conv"))
    ).select("conv_id", "turn", "role", "said", F.col("of_part").alias("part"), F.lit(True).alias("scene"))
    views = parts.join(speakers, F.col("conv").eqNullSafe(F.col("conv_id"))).select("conv", "of_part", "speaker")
    own = F.col("role") == F.col("speaker")
    head = F.when(own, "<|assistant|>\n").when(F.col("role") == "system", "<|system|>\n").otherwise(F.concat(F.lit("<|user:"), "role", F.lit("|>\n")))
    rendered = said.union(scenes).join(views, F.col("conv_id").eqNullSafe(F.col("conv")) & (F.col("part") == F.col("of_part"))).select(
        "conv_id", "speaker", "part",
        F.struct((~F.col("scene")).alias("after_scene"), "turn", "role", head.alias("head"), F.concat("said", F.lit("<|end|>\n")).alias("body"), own.alias("own")).alias("message"),
    )
    spans = F.aggregate(
        "messages",
        F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("mask")),
        lambda done, m: F.struct(
            (done["at"] + F.length(m["head"]) + F.length(m["body"])).alias("at"),
            F.when(m["own"], F.array_append(done["mask"], F.struct(
                (done["at"] + F.length(m["head"])).alias("start"), (done["at"] + F.length(m["head"]) + F.length(m["body"])).alias("end"),
            ))).otherwise(done["mask"]).alias("mask"),
        ),
        lambda done: done["mask"],
    )
    return (
        rendered.groupBy("conv_id", "speaker", "part").agg(F.array_sort(F.collect_list("message")).alias("messages"))
        .select(
            "conv_id", "speaker", "part", F.size("messages").alias("n_messages"),
            F.array_join(F.transform("messages", lambda m: F.concat(m["head"], m["body"])), "").alias("text"), spans.alias("mask"),
        )
    )


def conversation_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation from the view of each of its participants."""
    return perspectives(spark.read.parquet(f"{folder}/conversations.parquet"))
