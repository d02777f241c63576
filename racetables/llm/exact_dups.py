"""Exact duplicates by radix partitioning, most significant bytes first.

All texts start in one group.  Each level splits the groups by the next bytes of the texts: a
text alone in its group has no copy and leaves; texts that end together in a group are equal.
Later levels read longer slices, since the few texts that are still in play mostly are copies.
Texts are compared by their bytes throughout, so equality needs no digest; the one in the result
is only carried along.

Results in special cases: a null text equals an empty one; a null id counts as the smallest;
rows that repeat an id are judged one by one, and rows of one id with equal texts stay together.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from racetables.llm.common import stored, work_dir

FIRST_BYTES = 64
GROWTH = 16
_NO_ID = -(2**63)


def lower_ascii(text: Column) -> Column:
    """A-Z lower-cased, all other characters as they are."""
    plain = F.length(text) == F.octet_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                first_bytes: int = FIRST_BYTES, growth: int = GROWTH) -> DataFrame:
    """Per row of ``docs``: its id, keep_id (the largest id with the same text, but for the case of
    A-Z), group_size, kept, and the SHA-256 of its normalised text."""
    folder = work_dir(docs.sparkSession, "exact-dups")
    text = lower_ascii(F.coalesce(F.col(text_col), F.lit(""))).cast("binary")
    live = docs.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(_NO_ID)).alias("id"), F.monotonically_increasing_id().alias("row"),
        F.sha2(text, 256).alias("text_sha256"), F.lit(0).cast("long").alias("group"), text.alias("rest"))
    width, level, alone, ended = first_bytes, 0, [], []
    key = ["group", "slice", "ends"]
    while True:
        cut = live.select("id", "row", "text_sha256", "group", F.substring("rest", 1, width).alias("slice"),
                          (F.octet_length("rest") <= width).alias("ends"),
                          F.expr(f"substring(rest, {width + 1})").alias("rest"))
        # A group is named by one of its rows, since ids can repeat.  Groups are stored before the
        # join, so that it has a shuffle of its own, in which Spark can split the rows of a large one.
        groups = cut.groupBy(*key).agg(F.count("*").alias("n"), F.min("row").alias("into")).where("n > 1").select(*key, "into")
        groups = stored(groups, f"{folder}/groups-{level}")
        met = stored(cut.join(groups.hint("merge"), key, "left").select(
            "id", "row", "text_sha256", F.col("into").alias("group"), "ends",
            F.when(F.col("into").isNotNull() & ~F.col("ends"), F.col("rest")).alias("rest")), f"{folder}/level-{level}")
        alone.append(met.where("group is null").select("id", "text_sha256"))
        ended.append(met.where("group is not null and ends").select("id", "text_sha256", F.lit(level).alias("level"), "group"))
        live = met.where("group is not null and not ends").drop("ends")
        if live.isEmpty():
            break
        width, level = width * growth, level + 1
    equal = reduce(DataFrame.unionByName, ended)
    groups = stored(equal.groupBy("level", "group").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size")), f"{folder}/equal")
    single = reduce(DataFrame.unionByName, alone).withColumns({"keep_id": F.col("id"), "group_size": F.lit(1).cast("long")})
    found = single.unionByName(equal.join(groups, ["level", "group"]).drop("level", "group"))
    named = [F.when(F.col(c) != _NO_ID, F.col(c)).alias(name) for c, name in (("id", id_col), ("keep_id", "keep_id"))]
    return found.select(*named, "group_size", (F.col("id") == F.col("keep_id")).alias("kept"), "text_sha256")
