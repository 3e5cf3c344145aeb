"""Training dialogues from the perspective of every participant.

Each participant in turn plays the assistant: its turns are what a model is to
learn, and the turns of all others appear as those of named users.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Turns in one training row.  Longer dialogues go on in further parts.
PART_TURNS = 1024
#: Roles that set the scene and take no perspective of their own.
NARRATORS = ("system",)


def escaped(text: str) -> Column:
    r"""``text`` without anything that reads as a control mark: ``<|`` becomes ``<\|``, and ``|>`` becomes ``|\>``.

    Marks that already hold backslashes get one more, so taking one away restores the text.
    """
    opened = F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")
    return F.regexp_replace(opened, r"\|(\\*)>", r"|$1\\>")


def perspectives(
    turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", speaker: str = "role", text: str = "text",
    part_turns: int = PART_TURNS,
) -> DataFrame:
    """conv_id, perspective, part, text, pieces, trained.

    ``pieces`` are the rendered turns that make up ``text``, in the order of
    turns, and ``trained`` tells for each whether its loss counts.  A dialogue
    of at most ``part_turns`` numbered turns is one row per perspective.  Turns with the same
    number are ordered by speaker and text, and exact repeats count once.  A
    NULL or blank speaker appears as user "unknown" and gets no perspective; a
    NULL text is an empty turn.  Turns without a number are all kept, in parts
    numbered from -1 down that hold about ``part_turns`` of them at most.
    Control marks inside texts and names are escaped, see :func:`escaped`.
    """
    name = F.trim(F.coalesce(F.col(speaker).cast("string"), F.lit("")))
    number = F.col(turn).cast("long")
    said = turns.select(
        F.col(conv_id).alias("conv_id"), number.alias("turn"), name.alias("speaker"), F.coalesce(text, F.lit("")).alias("said"),
        # Tells equal turns without a number apart.
        F.when(number.isNull(), F.monotonically_increasing_id()).alias("copy"),
    ).distinct()
    # Only conversations with more turns without a number than fit in one part.
    loose = (
        turns.where(number.isNull()).groupBy(F.col(conv_id).alias("loose_conv")).agg(F.ceil(F.count(F.lit(1)) / part_turns).alias("loose_parts"))
        .where("loose_parts > 1")
    )
    loose_part = -1 - F.pmod(F.xxhash64("copy"), F.coalesce("loose_parts", F.lit(1)))
    players = (
        said.where(~F.col("speaker").isin("", *NARRATORS))
        .select(F.col("conv_id").alias("of_conv"), F.col("speaker").alias("perspective"))
        .distinct()
    )
    own = F.col("speaker") == F.col("perspective")
    user = F.concat(F.lit("<|user:"), F.when(F.col("speaker") == "", "unknown").otherwise(escaped("speaker")), F.lit("|>"))
    head = F.when(own, "<|assistant|>").when(F.col("speaker").isin(*NARRATORS), "<|system|>").otherwise(user)
    rendered = F.struct(
        "turn", "speaker", "said", F.concat(head, F.lit("\n"), escaped("said"), F.lit("<|end|>\n")).alias("piece"), own.alias("trained")
    )
    return (
        said.join(players, F.col("conv_id").eqNullSafe(F.col("of_conv")))
        .join(loose, F.col("conv_id").eqNullSafe(F.col("loose_conv")), "left")
        .groupBy("conv_id", "perspective", F.coalesce(F.floor(F.col("turn") / part_turns), loose_part).alias("part"))
        .agg(F.array_sort(F.collect_list(rendered)).alias("turns"))
        .select(
            "conv_id", "perspective", "part", F.array_join("turns.piece", "").alias("text"),
            F.col("turns.piece").alias("pieces"), F.col("turns.trained").alias("trained"),
        )
    )
