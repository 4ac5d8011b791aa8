"""Nearest known spelling of misspelt names.

Two texts differ in at most ``k`` inserted, deleted or replaced characters only
if some text is left of both after at most ``k`` deletions from each. So names
meet on what is left, by an ordinary join, and only those that meet are compared
character by character.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fornada.operators.joins import broadcast_if_bounded


def without_one_character(text: Column) -> Column:
    """Every text that is left when one character goes."""
    places = F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text))).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))


def deletion_neighbours(text: Column, deletions: int) -> Column:
    """``text`` and what is left of it after up to ``deletions`` deletions."""
    found = level = F.array(text)
    for _ in range(deletions):
        level = F.array_distinct(F.flatten(F.transform(level, without_one_character)))
        found = F.concat(found, level)
    return F.array_distinct(found)


def nearest_spelling(names: DataFrame, known: DataFrame, max_edits: int = 2) -> DataFrame:
    """(name, id, distance) of each of ``names`` with a known spelling within ``max_edits``.

    ``names`` has one column ``name``, ``known`` has ``spelling`` and ``id``. Of
    equally near spellings, the smallest id counts. Characters are Unicode code
    points.
    """
    longest = known.agg(F.max(F.length("spelling"))).first()[0]
    # a name much longer than any spelling has none near it
    possible = names.filter(F.length("name") <= (longest or 0) + max_edits)
    parts = possible.select("name", F.explode(deletion_neighbours(F.col("name"), max_edits)).alias("part"))
    spellings = known.select("spelling", "id").distinct().select(
        "spelling", "id", F.explode(deletion_neighbours(F.col("spelling"), max_edits)).alias("part")
    )
    met = parts.join(broadcast_if_bounded(spellings), "part").select("name", "spelling", "id").distinct()
    near = met.withColumn("distance", F.levenshtein("name", "spelling")).filter(F.col("distance") <= max_edits)
    return near.groupBy("name").agg(F.min(F.struct("distance", "id")).alias("best")).select("name", "best.id", "best.distance")
