"""Joining texts that a few edits turn into each other, without comparing all of them.

If ``most`` edits turn one text into another, at least one of ``most + 1`` consecutive pieces of the
second stands unchanged in the first, shifted by no more than the edits before it.  So the second text
is looked up by its pieces, and the first by the substrings that could be one of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def edit_pairs(left: DataFrame, right: DataFrame, block: str, text: str, most: int = 3) -> DataFrame:
    """``left_text``, ``right_text`` and ``edits`` of every pair with an equal ``block`` and at most ``most`` edits.

    An edit inserts, deletes or replaces one character.  Both inputs hold distinct texts, none of them NULL.
    """
    pieces = most + 1
    # The pieces of a text of length l: piece i goes from l * i / pieces to l * (i + 1) / pieces.
    known = f"""transform(sequence(0, {most}), i -> xxhash64({block}, char_length({text}), i,
        substr({text}, char_length({text}) * i DIV {pieces} + 1, char_length({text}) * (i + 1) DIV {pieces} - char_length({text}) * i DIV {pieces})))"""
    # What a text of length l would have there, moved by s, with d characters more or less in all.
    wanted = f"""flatten(transform(sequence(-{most}, {most}), d -> flatten(transform(
        filter(sequence(-{most}, {most}), s -> abs(s) + abs(d - s) <= {most} AND char_length({text}) - d >= 0),
        s -> transform(
            filter(sequence(0, {most}), i -> (char_length({text}) - d) * i DIV {pieces} + s >= 0 AND (char_length({text}) - d) * (i + 1) DIV {pieces} + s <= char_length({text})),
            i -> xxhash64({block}, char_length({text}) - d, i, substr({text}, (char_length({text}) - d) * i DIV {pieces} + s + 1,
                (char_length({text}) - d) * (i + 1) DIV {pieces} - (char_length({text}) - d) * i DIV {pieces})))))))"""
    a = left.select(F.col(block).alias("_a"), F.col(text).alias("left_text"), F.explode(F.array_distinct(F.expr(wanted))).alias("_key"))
    b = right.select(F.col(block).alias("_b"), F.col(text).alias("right_text"), F.explode(F.expr(known)).alias("_key"))
    pairs = a.join(b, "_key").filter("_a = _b").select("left_text", "right_text").distinct()
    return pairs.withColumn("edits", F.levenshtein("left_text", "right_text", most)).filter("edits >= 0")
