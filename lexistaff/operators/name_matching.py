"""Known names behind misspelt ones, without comparing every pair of names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexistaff.operators.audits import name_key

# Characters of a name from which its index entries are made.
PREFIX = 32


def _one_less(texts: Column) -> Column:
    """``texts`` and each of them with any one character left out."""
    shorter = F.flatten(F.transform(texts, lambda t: F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(t), F.lit(1))), lambda i: F.concat(F.substring(t, F.lit(1), i - 1), F.substring(t, i + 1, F.length(t))))))
    return F.array_distinct(F.concat(texts, shorter))


def near_names(written: DataFrame, known: DataFrame, by: str, *, distance: int = 2, prefix: int = PREFIX) -> DataFrame:
    """Pairs of a ``name`` of ``written`` and a ``known_name`` of ``known`` with the same ``by``
    that ``distance`` edits or fewer turn into each other, and the number of edits.

    Names are compared trimmed and in lower case. Each is indexed by what is left of its
    first ``prefix`` characters after leaving out up to ``distance`` of them. Names within
    that distance share an entry: each edit costs either side at most one character. So
    only names with a common entry are compared, and long names need no more entries
    than others. No pair within the distance is lost."""
    def indexed(names: DataFrame, name: str) -> DataFrame:
        keyed = names.select(by, name, name_key(name).alias(f"_{name}"))
        entries = F.array(F.substring(f"_{name}", 1, prefix))
        for _ in range(distance):
            entries = _one_less(entries)
        return keyed.select("*", F.explode(entries).alias("_entry"))

    sides = indexed(written, "name").join(indexed(known, "known_name"), [by, "_entry"])
    candidates = sides.where(F.abs(F.length("_name") - F.length("_known_name")) <= distance).drop("_entry").distinct()
    edits = F.levenshtein("_name", "_known_name", distance)  # -1 beyond the distance
    return candidates.withColumn("distance", edits).where("distance >= 0").select(by, "name", "known_name", "distance")


def name_corrections(used: DataFrame, known: DataFrame) -> DataFrame:
    """For each used name that is not a known one of its ``kind``: the known names up to two edits away.

    ``used`` has a row per use (``kind``, ``name``), ``known`` the right names (``kind``,
    ``known_name``). Uses are counted per name first, so the log meets no other table."""
    known = known.where("known_name IS NOT NULL").distinct()
    counted = used.where("name IS NOT NULL").groupBy("kind", "name").agg(F.count(F.lit(1)).alias("uses"))
    wrong = counted.join(known.withColumnRenamed("known_name", "name"), ["kind", "name"], "left_anti")
    return near_names(wrong, known, "kind").join(wrong, ["kind", "name"]).select("kind", "name", "known_name", "distance", "uses")
