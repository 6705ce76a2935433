"""Dialogues told from each participant's side, for training a model to speak as any of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"


def rotate_perspectives(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn",
                        speaker: str = "role", text: str = "text", instructions: str = "system") -> DataFrame:
    """Each conversation once per participant, with that speaker as assistant and all others as users.

    Returns one row per participant and turn: ``conv_id``, ``perspective`` (the speaker who is the
    assistant), ``turn``, ``role`` (assistant, user or system), ``name`` (of a user, else null),
    ``message`` (the turn as text for the model) and ``train_start`` and ``train_end``, the characters
    of the message that count for the loss: an assistant's words and the end mark after them. For all
    other turns both are 0. The messages of one perspective in the order of ``turn`` are the dialogue;
    they stay rows, so that no conversation is too long for one task.

    Turns of the speaker ``instructions`` are system messages for everyone. A turn without a speaker is
    a user's without a name. Neither has a perspective of its own, and a conversation with no other
    turns has none. Null texts count as empty. Repeated rows yield repeated rows, and a null
    conversation id is an id like any other. Other columns are ignored.
    """
    said = turns.select(F.col(conversation).alias("conv_id"), F.col(turn).alias("turn"),
                        F.col(speaker).alias("speaker"), F.coalesce(F.col(text), F.lit("")).alias("said"))
    sides = (said.where(F.col("speaker") != instructions)
             .select(F.col("conv_id").alias("_conv"), F.col("speaker").alias("perspective")).distinct())
    role = (F.when(F.col("speaker") == F.col("perspective"), "assistant")
            .when(F.col("speaker") == instructions, "system").otherwise("user"))
    named = F.when(F.col("role") == "user", F.col("speaker"))
    head = F.concat(F.lit(START), F.col("role"), F.coalesce(F.concat(F.lit(" name="), F.col("name")), F.lit("")), F.lit("\n"))
    trained = F.col("role") == "assistant"
    return (said.join(sides, F.col("conv_id").eqNullSafe(F.col("_conv")))
            .withColumn("role", role).withColumn("name", named).withColumn("head", head)
            .select("conv_id", "perspective", "turn", "role", "name",
                    F.concat("head", "said", F.lit(END + "\n")).alias("message"),
                    F.when(trained, F.length("head")).otherwise(0).alias("train_start"),
                    F.when(trained, F.length("head") + F.length("said") + len(END)).otherwise(0).alias("train_end")))
