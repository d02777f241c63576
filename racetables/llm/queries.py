"""One job per operator: ``(spark, data_dir)`` to a DataFrame, with production parameters.

The folder holds the tables documents, labels, pages, embeddings and benchmark as Parquet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from racetables.llm import alignment, bpe, exact_dups, html_text, licenses, lines, near_dups, packing, passages, quality, topk, warc, whitening
from racetables.llm.common import free_name, numbered_rows, stored, tokenizer_file, work_dir

SEQUENCE_TOKENS = 2048
MIN_QUALITY = 0.3
BROADCAST_COPIES = 4_000_000


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length and digest of every document's ids, and of the text decoded from them."""
    path = tokenizer_file("word_bpe_49k.json")
    both = bpe.decode(bpe.encode(_table(spark, data_dir, "documents"), path), path, keep_ids=True)
    return both.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces with their places in sequences of 2,048 tokens."""
    return pack_tokens(_table(spark, data_dir, "documents"))


def pack_tokens(docs: DataFrame) -> DataFrame:
    encoded = bpe.encode(docs, tokenizer_file("byte_bpe_50k.json"))
    return packing.pack(packing.token_pieces(encoded, SEQUENCE_TOKENS), SEQUENCE_TOKENS)


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the document that stays for its text."""
    return exact_dups.mark_copies(_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as its WARC record reads after all were written and read back."""
    folder = work_dir(spark, "warc")
    warc.write_archive(_table(spark, data_dir, "pages"), folder)
    return warc.verified(warc.read_archive(spark, folder)).select(
        "page_id", F.length("payload").cast("long").alias("payload_bytes"), F.replace("payload_digest", F.lit("sha1:")).alias("payload_digest"),
        "record_type", "refers_to")


def documents_without_shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its lines, how many of them other documents keep, and a digest of the rest."""
    return lines.drop_shared_lines(_table(spark, data_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def without_shared_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with their texts, and n_chars, as they are without lines that other documents keep."""
    cleaned = lines.drop_shared_lines(docs, with_counts=False)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the first of its group of near copies, on shingles of four words."""
    found = near_dups.near_duplicates(_table(spark, data_dir, "documents"), shingle_words=4)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def held_out() -> Column:
    """A fifth of all documents, by their ids, from which no label is learned."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score."""
    judged = judge_quality(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))
    return judged.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted"))


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with the column score."""
    return quality.scores(docs.drop("score"), quality.fit(docs, labels, ~held_out()))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return html_text.main_text(_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five largest inner products for every fiftieth vector."""
    vectors = _table(spark, data_dir, "embeddings").select("vec_id", topk.as_integers(F.col("embedding"), 256).alias("vector"))
    return topk.largest_products(vectors, vectors.where(F.col("vec_id") % 50 == 0), k=5)


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's first 16 whitened components."""
    vectors = _table(spark, data_dir, "embeddings").select("vec_id", whitening.fixed_point(F.col("embedding"), 64, 1_000_000).alias("vector"))
    return whitening.whiten(vectors)


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document."""
    aligned = alignment.align(_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"), tokenizer_file("piece_bpe_32k.model"))
    return alignment.rate_links(aligned)


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its words that lie in passages of benchmark items."""
    marked = passages.mark_passages(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return marked.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                         F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence notice in the documents, with its place."""
    return licenses.find_notices(_table(spark, data_dir, "documents"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` whose quality score is high enough."""
    name = free_name(docs, "score")
    judged = quality.scores(docs, quality.fit(docs, labels, ~held_out()), score_col=name)
    return judged.where(F.col(name) >= MIN_QUALITY).select(*docs.columns)


def keep_first_copies(docs: DataFrame) -> DataFrame:
    """One row of each group of near copies in ``docs``, one with the smallest id; ids may be null or repeat.

    Texts stay where they are stored: copies are named by file and place, and up to ``BROADCAST_COPIES``
    of them are sent to all tasks; only more than that are dropped by a join that shuffles the texts."""
    folder = work_dir(docs.sparkSession, "first-copies")
    rows = numbered_rows(docs, f"{folder}/rows")
    found = near_dups.near_duplicates(rows.select("row", "doc.text"), id_col="row").select("row", "component_id")
    groups = stored(found, f"{folder}/groups")
    held = groups.groupBy("component_id").agg(F.count("*").alias("held")).where("held > 1").select("component_id")
    members = groups.join(held, "component_id").join(rows.select("row", "doc.doc_id"), "row")
    firsts = members.groupBy("component_id").agg(F.min(F.struct("doc_id", "row")).alias("first"))
    copies = stored(members.join(firsts, "component_id").where(F.col("row") != F.col("first.row")).select("row"), f"{folder}/copies")
    dropped = F.broadcast(copies) if copies.count() <= BROADCAST_COPIES else copies
    return rows.join(dropped, "row", "left_anti").select("doc.*")
