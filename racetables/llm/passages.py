"""Passages of test items in documents, found through a positional inverted index.

The index holds a posting (term, document, position) for every word of every document, in
segments that are sorted by term.  An item is looked for by its windows of ``WINDOW_WORDS``
successive words.  Of each window the two terms with the fewest postings are read; their lists are
shifted by the terms' places in the window and intersected, which leaves the places where the
window can begin.  Those are confirmed word by word on the document's own text, so neither terms
nor documents need more than a hash as their name.

``near_matches`` reads the same index for looser copies: documents in which an item's rarest terms
lie close together, in any order.

Everything is built from DataFrame functions.  Windows are broadcast only up to ``BROADCAST_ROWS``
rows, and so are the names of documents to confirm; larger sets are joined by a shuffle.

Results in special cases: a null or empty text has no words and no hits; an item without words is
never found; items that repeat an id count once; an item without an id marks words but isn't
named; rows that repeat an id are judged each by its own text.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from racetables.llm.common import stored, work_dir

WINDOW_WORDS = 10
BROADCAST_ROWS = 1_000_000
LISTS = 2
# ASCII characters but for digits and letters.
_BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z, and nothing else, in lower case."""
    plain = F.length(text) == F.octet_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def words(text: Column) -> Column:
    """Words as they are written."""
    return F.array_remove(F.split(text, _BETWEEN), "")


def _small(df: DataFrame) -> DataFrame:
    """``df``, to be broadcast if it has at most ``BROADCAST_ROWS`` rows."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def _named(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.col(id_col).alias("id"), F.xxhash64(F.col(id_col), text).alias("doc"), text.alias("text"))


def write_index(docs: DataFrame, folder: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The postings (term, doc, at) of ``docs``, stored in ``folder``."""
    placed = _named(docs, id_col, text_col).select("doc", F.posexplode(words(F.col("text"))).alias("at", "word"))
    postings = placed.select(F.xxhash64(lower_ascii(F.col("word"))).alias("term"), "doc", "at")
    return stored(postings.sortWithinPartitions("term"), folder)


def item_windows(items: DataFrame, size: int, item_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """(item, phrase array<string>) for every window of every item; fewer words are one window."""
    whole = items.select(F.col(item_col).cast("string").alias("item"), words(lower_ascii(F.col(text_col))).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))
    return whole.select("item", "words", F.explode(starts).alias("start")).select("item", F.slice("words", F.col("start"), size).alias("phrase")).distinct()


def _rarest(index: DataFrame, phrases: DataFrame, key: str, lists: int) -> DataFrame:
    """(``key``, lead, terms array<(term, gap)>): the terms of each phrase with the fewest postings,
    the rarest first at place ``lead``; phrases with a term that no document holds are left out."""
    terms = phrases.select(key, F.posexplode("phrase").alias("place", "word")).select(key, "place", F.xxhash64("word").alias("term"))
    held = index.join(_small(terms.select("term").distinct()), "term").groupBy("term").agg(F.count("*").alias("n"))
    ranked = terms.join(held, "term", "left").groupBy(key).agg(F.array_sort(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "place", "term"))).alias("terms"))
    lead = F.col("terms")[0]["place"]
    return ranked.where(F.col("terms")[0]["n"] > 0).select(
        key, lead.alias("lead"), F.transform(F.slice("terms", 1, lists), lambda t: F.struct(t["term"], (t["place"] - lead).alias("gap"))).alias("terms"))


def phrase_candidates(index: DataFrame, phrases: DataFrame, folder: str) -> DataFrame:
    """(doc, start, phrase_id): where the rarest terms of a phrase stand in its order and distance."""
    rare = stored(_rarest(index, phrases, "phrase_id", LISTS), f"{folder}/rarest")
    # Neighbouring windows mostly share their rarest terms, which are then read once.
    groups = stored(rare.select("terms").distinct().withColumn("group", F.monotonically_increasing_id()), f"{folder}/groups")
    asked = groups.select("group", (F.size("terms")).alias("size"), F.posexplode("terms").alias("nth", "t")).select(
        "group", "size", F.expr("shiftleft(1, nth)").alias("bit"), "t.term", "t.gap")
    shifted = index.join(_small(asked), "term").select("group", "size", "bit", "doc", (F.col("at") - F.col("gap")).alias("at"))
    common = shifted.groupBy("group", "size", "doc", "at").agg(F.bit_or("bit").alias("bits")).where("bits = shiftleft(1, size) - 1")
    return common.join(_small(rare.join(groups, "terms").select("group", "phrase_id", "lead")), "group").select(
        "doc", (F.col("at") - F.col("lead")).alias("start"), "phrase_id").where("start >= 0")


def confirmed(docs: DataFrame, candidates: DataFrame, phrases: DataFrame) -> DataFrame:
    """(doc, start, length, phrase_id) of the candidates whose every word stands in the document."""
    claims = candidates.join(_small(phrases), "phrase_id").groupBy("doc").agg(F.collect_list(F.struct("start", "phrase_id", "phrase")).alias("claims"))
    asked = docs.join(_small(candidates.select("doc").distinct()), "doc", "left_semi").dropDuplicates(["doc"])
    # The array binds the words, so that a text is split once and not for each claim.
    real = F.transform(F.array(words(lower_ascii(F.col("text")))), lambda w: F.filter(
        "claims", lambda c: F.slice(w, c["start"] + 1, F.size(c["phrase"])) == c["phrase"]))[0]
    return asked.join(claims, "doc").select("doc", F.explode(real).alias("c")).select(
        "doc", "c.start", F.size("c.phrase").alias("length"), "c.phrase_id")


def mark_passages(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
                  item_text_col: str = "text", window: int = WINDOW_WORDS) -> DataFrame:
    """Per row of ``docs``: (``id_col``, n_words, n_hit, items).  A word is hit if it lies in an
    occurrence of an item's window; ``items`` are the ids of the items found, sorted as strings."""
    folder = work_dir(docs.sparkSession, "passages")
    named = _named(docs, id_col, text_col)
    windows = stored(item_windows(items, window, item_col, item_text_col), f"{folder}/windows")
    phrases = stored(windows.select("phrase").distinct().withColumn("phrase_id", F.monotonically_increasing_id()), f"{folder}/phrases")
    index = write_index(docs, f"{folder}/index", id_col, text_col)
    candidates = stored(phrase_candidates(index, phrases, folder), f"{folder}/candidates")
    found = stored(confirmed(named, candidates, phrases), f"{folder}/found")
    places = F.array_distinct(F.flatten(F.collect_list(F.expr("sequence(start, start + length - 1)"))))
    hits = found.groupBy("doc").agg(F.size(places).cast("long").alias("n_hit"))
    owners = _small(windows.join(phrases, "phrase").where("item is not null").select("phrase_id", "item"))
    named_items = found.select("doc", "phrase_id").distinct().join(owners, "phrase_id").groupBy("doc").agg(F.array_sort(F.collect_set("item")).alias("items"))
    counted = named.select(F.col("id").alias(id_col), "doc", F.size(words(F.col("text"))).cast("long").alias("n_words"))
    return counted.join(hits.join(named_items, "doc", "left"), "doc", "left").select(
        id_col, "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def near_matches(index: DataFrame, items: DataFrame, folder: str, terms: int = 4, within: int = 20, item_col: str = "item_id",
                 text_col: str = "text") -> DataFrame:
    """(item, doc, at): places of an item's rarest term with its next rarest terms, ``terms`` in all
    or as many as it has, each at most ``within`` words away."""
    whole = items.select(F.col(item_col).cast("string").alias("item"), F.array_distinct(words(lower_ascii(F.col(text_col)))).alias("phrase"))
    rare = stored(_rarest(index, whole, "item", terms), f"{folder}/rarest-of-items")
    asked = rare.select("item", F.size("terms").alias("size"), F.posexplode("terms").alias("nth", "t")).select("item", "size", "nth", "t.term")
    listed = index.join(_small(asked), "term").withColumn("block", F.floor(F.col("at") / within))
    first = listed.where("nth = 0").select("item", "size", "doc", "at", F.explode(F.array(*[F.col("block") + k for k in (-1, 0, 1)])).alias("block"))
    others = listed.where("nth > 0").select("item", "doc", "nth", F.col("at").alias("other"), "block")
    close = first.join(others, ["item", "doc", "block"], "left").where(F.col("other").isNull() | (F.abs(F.col("at") - F.col("other")) <= within))
    return close.groupBy("item", "size", "doc", "at").agg(F.countDistinct("nth").alias("n")).where("n = size - 1").select("item", "doc", "at")
