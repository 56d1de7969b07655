"""Multi-party dialogues rendered once from every participant's point of view.

A model can learn from each speaker of a conversation.  For every participant
the dialogue is written with that speaker as the assistant and all others as
named users, and only the assistant's words are marked for training.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.tables import running_total, stored

PART_CHARS = 100_000


def render_perspectives(
    turns: DataFrame, conversation_col: str = "conv_id", turn_col: str = "turn", speaker_col: str = "role",
    text_col: str = "text", narrator: str = "system", part_chars: int = PART_CHARS,
) -> DataFrame:
    """One row per conversation, participant and part: ``conversation_col``,
    ``assistant`` (the participant), ``part`` (from 0), ``text`` and ``trained``,
    the ``start`` and ``end`` characters of what the assistant says, its end
    marker included.

    Turns are written ``<|im_start|>ROLE\\n...<|im_end|>\\n`` with the role
    ``assistant``, ``user name=SPEAKER`` or, for the ``narrator``, its own name.
    The narrator is never the assistant.  A new part begins at the first turn
    after every ``part_chars`` characters of the conversation, so a row stays
    small however long the conversation is.

    Turns without text are left out; a turn without speaker is said by
    ``unknown``, who is never the assistant.  Turns with equal numbers are ordered
    by speaker and text, those without a number come last, and repeated rows are
    said repeatedly.  Turns with a NULL conversation form one conversation.  A
    conversation with no participant gives no row.  Other
    columns are not read.
    """
    said = stored(
        turns.where(F.col(text_col).isNotNull()).select(
            # In a struct, a NULL id equals itself in joins.
            F.struct(F.col(conversation_col).alias("id")).alias("conversation"),
            F.coalesce(F.col(turn_col).cast("long"), F.lit((1 << 62))).alias("turn"),
            F.coalesce(F.col(speaker_col), F.lit("unknown")).alias("speaker"),
            F.col(text_col).alias("text"),
            F.length(text_col).alias("chars"),
        )
    )
    order = ["turn", "speaker", "text"]
    placed = running_total(
        said, ["conversation"], order, "chars", "before", cut=F.floor(F.col("turn") / 256)
    ).withColumn("part", F.floor(F.col("before") / part_chars))
    speakers = (
        said.where(~F.col("speaker").isin(narrator, "unknown"))
        .select(F.col("conversation").alias("of"), F.col("speaker").alias("assistant"))
        .distinct()
    )
    own = F.col("speaker") == F.col("assistant")
    role = (
        F.when(own, "assistant")
        .when(F.col("speaker") == narrator, narrator)
        .otherwise(F.concat(F.lit("user name="), "speaker"))
    )
    head = F.concat(F.lit("<|im_start|>"), role, F.lit("\n"))
    turn = F.struct(*order, head.alias("head"), F.concat("text", F.lit("<|im_end|>")).alias("body"), own.alias("own"))
    spans = F.expr("""aggregate(turns, struct(0 AS at, cast(array() AS array<struct<start: int, end: int>>) AS spans),
        (a, t) -> struct(
            a.at + length(t.head) + length(t.body) + 1 AS at,
            IF(t.own, array_append(a.spans, struct(a.at + length(t.head) AS start,
                a.at + length(t.head) + length(t.body) AS end)), a.spans) AS spans)).spans""")
    return (
        placed.join(speakers, F.col("conversation") == F.col("of"))
        .groupBy("conversation", "assistant", "part")
        .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
        .select(
            F.col("conversation.id").alias(conversation_col), "assistant", "part",
            F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit("\n"))), "").alias("text"),
            spans.alias("trained"),
        )
    )
