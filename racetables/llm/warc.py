"""A content-addressed store of WARC records.

``write_archive`` keeps two tables: ``payloads`` has the bytes of every distinct payload once,
``records`` has the exact headers of every record.  Payloads count as equal only if their
SHA-256, SHA-1 and length all agree.  The page with the smallest id among equal payloads is
stored as a response, the others as revisits that refer to it.  ``read_archive`` puts the
original records together again by a join on the digest.

Results in special cases: null html is an empty payload; a null id counts as larger than any
other; rows that repeat the id of a response are responses too; line breaks in a URL are
percent-encoded, so that they can't end a header.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from racetables.llm.common import stored

_HEX_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_ID = "urn:page:"
_END = "\r\n"


def base32_sha1(payload: Column) -> Column:
    """SHA-1 in base 32, as payload digests are written."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, at, 10), 16, 32), 8, "0") for at in range(1, 41, 10)]
    return F.translate(F.concat(*parts), _HEX_DIGITS, _BASE32)


def _lines(*lines) -> Column:
    """Header lines and the empty line after them; a null line is left out."""
    return F.concat(F.array_join(F.array(*[F.lit(x) if isinstance(x, str) else x for x in lines]), _END), F.lit(_END * 2))


def write_archive(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                  date: str = "1970-01-01T00:00:00Z", min_revisit_bytes: int = 0) -> None:
    """Store a record for every row of ``pages``, all dated ``date``.  Pages whose payload has
    fewer than ``min_revisit_bytes`` are all responses."""
    payload = F.encode(F.coalesce(F.col(html_col), F.lit("")), "UTF-8")
    key = ["sha256", "sha1", "bytes"]
    captured = pages.select(
        F.col(id_col).cast("long").alias("page_id"), F.coalesce(F.col(url_col), F.lit("")).alias("url"), payload.alias("payload")
    ).withColumns({"sha256": F.sha2("payload", 256), "sha1": base32_sha1(F.col("payload")), "bytes": F.length("payload").cast("long")})
    payloads = stored(captured.groupBy(*key).agg(F.min("page_id").alias("first_page"), F.first("payload").alias("payload")), f"{folder}/payloads")
    records = captured.drop("payload").join(payloads.drop("payload"), key)
    revisit = (F.col("bytes") >= min_revisit_bytes) & ~F.col("page_id").eqNullSafe(F.col("first_page"))
    uri = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    http = _lines("HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8", F.concat(F.lit("Content-Length: "), F.col("bytes")))
    header = _lines(
        "WARC/1.1",
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit(f"WARC-Record-ID: <{_ID}"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">")),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), uri),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("sha1")),
        F.when(revisit, F.concat(F.lit(f"WARC-Refers-To: <{_ID}"), F.col("first_page"), F.lit(">"))),
        F.when(revisit, "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        "Content-Type: application/http; msgtype=response",
        F.concat(F.lit("Content-Length: "), F.octet_length("http") + F.when(revisit, 0).otherwise(F.col("bytes"))))
    records.withColumn("http", http).select("sha256", header.alias("header"), "http").write.option("compression", "zstd").parquet(f"{folder}/records")


def _field(name: str) -> Column:
    return F.regexp_extract("header", f"\r\n{name}: ([^\r]*)\r\n", 1)


def _page(name: str) -> Column:
    """The page id in a record's URI, null if there is none."""
    return F.regexp_extract("header", f"\r\n{name}: <{_ID}(-?\\d*)>", 1).try_cast("long")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored record: record (its exact bytes), payload (that of the response it refers to,
    for a revisit), and page_id, url, record_type, payload_digest and refers_to from its header.
    intact says whether the payload has the digest that the header names."""
    records = spark.read.parquet(f"{folder}/records")
    payloads = spark.read.parquet(f"{folder}/payloads").select("sha256", "payload")
    block = F.when(F.col("record_type") == "response", F.col("payload")).otherwise(F.lit(b""))
    return records.join(payloads, "sha256").withColumns({
        "record_type": _field("WARC-Type"), "url": _field("WARC-Target-URI"), "payload_digest": _field("WARC-Payload-Digest"),
        "page_id": _page("WARC-Record-ID"), "refers_to": _page("WARC-Refers-To"),
    }).select(
        "page_id", "url", "record_type", "refers_to", "payload_digest", "payload",
        F.concat(F.encode("header", "UTF-8"), F.encode("http", "UTF-8"), block, F.lit(b"\r\n\r\n")).alias("record"),
        (F.concat(F.lit("sha1:"), base32_sha1(F.col("payload"))) == F.col("payload_digest")).alias("intact"))


def verified(records: DataFrame) -> DataFrame:
    """``records`` as :func:`read_archive` gives them; a payload that isn't intact ends the job."""
    fault = F.concat(F.lit("The stored payload of this page doesn't have the digest in its header: "), F.coalesce(F.col("page_id").cast("string"), F.lit("no id")))
    return records.withColumn("payload_digest", F.when(F.col("intact"), F.col("payload_digest")).otherwise(F.raise_error(fault)))
