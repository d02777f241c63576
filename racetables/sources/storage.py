"""Stores and exports: month-partitioned Parquet race store, load ledger, CSV exports.

Parquet is the store; CSV is an export in the archive's established format (UTF-8 with
a byte-order mark, a header of the 37 columns, doubled quotes, empty strings as empty
fields).  Spark has no byte-order-mark option, so the mark is written as the first
character of the first header name; readers declare the schema and ignore header
names, so it never reaches a column name.

Every write that replaces data uses dynamic partition overwrite, so only the months
being written are replaced.  A job that rewrites a table it also reads first cuts
the lineage with ``checkpoint()`` into the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from racetables import schema

BOM = "\ufeff"
SORT = ["date", "jcd", "race_no", "waku"]
KEY = ["jcd", "hd", "rno"]


def _month_col(date_col: str = "date"):
    return F.substring(F.col(date_col), 1, 7)


def _csv_writer(df: DataFrame):
    return (
        df.write.option("header", True)
        .option("encoding", "UTF-8")
        .option("quote", '"')
        .option("escape", '"')
        .option("emptyValue", "")
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )


def _with_bom_header(df: DataFrame) -> DataFrame:
    first = df.columns[0]
    return df.withColumnRenamed(first, BOM + first)


def csv_month_sink(race_table: DataFrame, path: str, months=None) -> DataFrame:
    """Write one headered CSV per month (``path/month=yyyy-MM/``), replacing only the
    months written.  ``months`` defaults to the months present; a requested month
    without rows gets a header-only file.  Returns (month, row_count, race_count) read
    back from the files."""
    spark = race_table.sparkSession
    rows = race_table.select(*schema.RACE_COLUMNS).withColumn("month", _month_col())
    if months is not None:
        rows = rows.where(F.col("month").isin(*months))
    rows = materialize(rows)  # the pages behind the rows are parsed once
    present = {r[0] for r in rows.select("month").distinct().collect()}
    wanted = sorted(set(months) if months is not None else present)
    # A month is small (a few thousand races), so each month is one task and one file.
    ordered = rows.repartition("month").sortWithinPartitions("month", *SORT)
    if present:
        (
            _csv_writer(_with_bom_header(ordered))
            .mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("month")
            .csv(path)
        )
    empty = spark.createDataFrame([], schema.RACE_TABLE)
    for m in wanted:
        if m not in present:
            _csv_writer(_with_bom_header(empty.coalesce(1))).mode("overwrite").csv(
                os.path.join(path, f"month={m}")
            )
    back = csv_scan(spark, path, with_month=True).where(F.col("month").isin(*wanted)) if wanted else None
    counts = (
        back.groupBy("month").agg(F.count("*").alias("row_count"), F.count_distinct("race_id").alias("race_count"))
        if back is not None else spark.createDataFrame([], "month string, row_count long, race_count long")
    )
    months_df = spark.createDataFrame([(m,) for m in wanted], "month string")
    return months_df.join(counts, "month", "left").select(
        "month",
        F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"),
        F.coalesce("race_count", F.lit(0)).cast("long").alias("race_count"),
    )


def csv_scan(spark: SparkSession, path: str, with_month: bool = False) -> DataFrame:
    """Read exported CSVs back into the 37-column race table with the declared schema;
    empty fields become ''."""
    fields = list(schema.RACE_TABLE.fields)
    read_schema = schema.RACE_TABLE
    if with_month:
        from pyspark.sql.types import StringType, StructField, StructType

        read_schema = StructType(fields + [StructField("month", StringType())])
    df = (
        spark.read.schema(read_schema)
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("enforceSchema", True)
        .csv(path)
    )
    strings = [f.name for f in fields if f.name != "race_no"]
    df = df.fillna("", subset=strings)
    return df if with_month else df.select(*schema.RACE_COLUMNS)


# Columns whose whole numbers come back as '12.0' from a tool that guesses column types.
WHOLE_NUMBERS = [
    "reg_no", "age", "motor_no", "boat_no", "rank", "course", "wind_speed", "wave_height", "tansho_waku",
    "sanrentan_payout", "sanrenpuku_payout", "niren_tan_payout", "niren_puku_payout", "tansho_payout",
]


def restore_text(rows: DataFrame) -> DataFrame:
    """Race-table rows with the text form of values that were read with guessed types and written
    back: venue '1' is '01' again where the race_id says so, timing '0.1' is '.10', and whole
    numbers lose their '.0'.  Intact values stay as they are."""
    date, number = F.replace(F.col("date"), F.lit("-"), F.lit("")), F.format_string("%02d", "race_no")
    named = F.col("race_id").substr(F.length(date) + 1, F.length("race_id") - F.length(date) - F.length(number))
    jcd = F.when(F.regexp_replace(named, "^0+(?=.)", "") == F.col("jcd"), named).otherwise(F.col("jcd"))
    st = F.when(F.col("st").rlike(r"^0\.[0-9]{1,2}$"), F.rpad(F.col("st").substr(2, 3), 3, "0")).otherwise(F.col("st"))
    whole = {c: F.regexp_replace(c, r"^(0|[1-9][0-9]*)\.0$", "$1") for c in WHOLE_NUMBERS}
    return rows.withColumns({"jcd": jcd, "st": st, **whole})


def csv_year_sink(race_table: DataFrame, path: str, year: int, months, complete_months) -> DataFrame:
    """Write the requested months of ``year`` as one CSV (``path/year=yyyy/``), only when
    more than one month is requested, all are complete and rows exist.  Returns
    (year, months_requested, row_count, written)."""
    spark = race_table.sparkSession
    labels = sorted(f"{year:04d}-{int(m):02d}" for m in months)
    rows = race_table.select(*schema.RACE_COLUMNS).withColumn("month", _month_col()).where(
        F.col("month").isin(*labels)
    )
    rows = materialize(rows)  # the pages behind the rows are parsed once
    n = rows.count()
    write = len(labels) > 1 and set(labels) <= set(complete_months) and n > 0
    if write:
        # A year of races is bounded (under a million rows), so it fits one task.
        one = rows.repartition(1).sortWithinPartitions("month", *SORT).drop("month")
        _csv_writer(_with_bom_header(one)).mode("overwrite").csv(os.path.join(path, f"year={year:04d}"))
    return spark.createDataFrame(
        [(year, len(labels), n, write)], "year int, months_requested int, row_count long, written boolean"
    )


# ---------------------------------------------------------------------------
# Parquet race store and ledger
# ---------------------------------------------------------------------------

def with_year_month(df: DataFrame, date_col: str = "date") -> DataFrame:
    d = F.col(date_col)
    if dict(df.dtypes)[date_col] == "string":
        d = F.expr(f"try_to_date({date_col}, 'yyyy-MM-dd')")
    return df.withColumn("year", F.year(d)).withColumn("month", F.month(d))


def write_partitions(df: DataFrame, path: str, partition_cols=("year", "month")) -> None:
    """Replace exactly the partitions present in ``df``.  Large partitions are written by
    several tasks."""
    (
        df.hint("rebalance", *partition_cols)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def read_store(spark: SparkSession, path: str, table_schema=schema.RACE_TABLE) -> DataFrame:
    """Rows of a year/month-partitioned race store (empty when absent)."""
    from pyspark.sql.types import IntegerType, StructField, StructType

    full = StructType(list(table_schema.fields) + [
        StructField("year", IntegerType()), StructField("month", IntegerType())
    ])
    if not _exists(spark, path):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).option("basePath", path).parquet(path)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def year_union(spark: SparkSession, store_path: str, year: int, months) -> DataFrame:
    """Stored rows of the listed months of ``year``, duplicates kept (partition pruned)."""
    stored = read_store(spark, store_path)
    return stored.where(
        (F.col("year") == year) & F.col("month").isin(*[int(m) for m in months])
    ).select(*schema.RACE_COLUMNS)


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Stored ledger rows; an absent ledger is empty state."""
    if not _exists(spark, path):
        return spark.createDataFrame([], schema.LEDGER)
    return spark.read.schema(schema.LEDGER).parquet(path)


def ledger_state(ledger: DataFrame) -> DataFrame:
    """One row per race key: done if any row is done, and the latest save time."""
    return ledger.groupBy(*KEY).agg(
        F.max(F.col("done").cast("int")).cast("boolean").alias("done"),
        F.max("saved_at").alias("saved_at"),
    )


def read_checkpoint_json(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Ledger rows from checkpoint JSON files of earlier single-machine loads
    (``year, month, done_items, saved_at, all_races``; items are ``[jcd, hd, rno]``):
    done items are done, other listed races are not.  Files hold one pretty-printed
    document each (``multi_line``), or one document per line as
    :func:`write_checkpoint_json` writes them."""
    cp_schema = (
        "year int, month int, done_items array<array<string>>, saved_at string, "
        "all_races array<array<string>>"
    )
    cp = spark.read.schema(cp_schema).option("multiLine", multi_line).json(path)
    saved = F.to_timestamp("saved_at")
    done = cp.select(saved.alias("saved_at"), F.explode("done_items").alias("k")).select(
        F.col("k")[0].alias("jcd"), F.col("k")[1].alias("hd"),
        F.col("k")[2].try_cast("int").alias("rno"), F.lit(True).alias("done"), "saved_at",
    )
    listed = cp.select(saved.alias("saved_at"), F.explode(F.coalesce("all_races", F.array())).alias("k")).select(
        F.col("k")[0].alias("jcd"), F.col("k")[1].alias("hd"),
        F.col("k")[2].try_cast("int").alias("rno"), F.lit(False).alias("done"), "saved_at",
    )
    return done.unionByName(listed.join(done.select(*KEY), KEY, "left_anti"))


def write_checkpoint_json(ledger: DataFrame, manifest: DataFrame, path: str, saved_at: _dt.datetime) -> None:
    """Export load state per race month as checkpoint JSON documents (``year, month,
    done_items, saved_at, all_races``; items are ``[jcd, hd, rno]`` with ``rno`` as
    text), one JSON line per month, for tools that resume from that layout."""
    keys = manifest.select(*KEY).distinct()
    done = ledger_state(ledger).where(F.col("done")).select(*KEY)
    item = F.array(F.col("jcd"), F.col("hd"), F.col("rno").cast("string"))
    month = [F.substring("hd", 1, 4).cast("int").alias("year"), F.substring("hd", 5, 2).cast("int").alias("month")]
    listed = keys.select(*month, F.struct(F.col("hd"), F.col("jcd"), F.col("rno"), item.alias("i")).alias("k"))
    finished = keys.join(done, KEY, "left_semi").select(
        *month, F.struct(F.col("hd"), F.col("jcd"), F.col("rno"), item.alias("i")).alias("k"))
    all_races = listed.groupBy("year", "month").agg(F.sort_array(F.collect_list("k")).alias("a"))
    done_items = finished.groupBy("year", "month").agg(F.sort_array(F.collect_list("k")).alias("d"))
    doc = all_races.join(done_items, ["year", "month"], "left").select(
        "year", "month",
        F.coalesce(F.transform("d", lambda k: k["i"]), F.array()).alias("done_items"),
        F.lit(saved_at.isoformat()).alias("saved_at"),
        F.transform("a", lambda k: k["i"]).alias("all_races"),
    )
    doc.write.mode("overwrite").json(path)


def commit_load(rows: DataFrame, ledger_rows: DataFrame, store_path: str, ledger_path: str,
                manifest: DataFrame | None = None, manifest_path: str | None = None) -> None:
    """Commit a load: race rows first, then the ledger (so a replay after a crash finds
    the data and rewrites the same ledger).  Ledger partitions are by race month."""
    write_partitions(with_year_month(rows), store_path)
    led = ledger_rows.withColumn("ym", F.substring("hd", 1, 6))
    write_partitions(led, ledger_path, ("ym",))
    if manifest is not None and manifest_path is not None:
        write_manifest(manifest, manifest_path)


def write_manifest(manifest: DataFrame, path: str) -> None:
    """Replace the race months that ``manifest`` has keys of."""
    rows = manifest.select(*[f.name for f in schema.MANIFEST.fields])
    write_partitions(rows.withColumn("ym", F.substring("hd", 1, 6)), path, ("ym",))


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("basePath", path).parquet(path).select(*[f.name for f in schema.MANIFEST.fields])


def read_ledger_store(spark: SparkSession, path: str) -> DataFrame:
    if not _exists(spark, path):
        return spark.createDataFrame([], schema.LEDGER)
    return spark.read.option("basePath", path).parquet(path).select(*[f.name for f in schema.LEDGER.fields])


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage before a table is rewritten from itself (a reliable checkpoint in
    the session's ``spark.checkpoint.dir``)."""
    from racetables import session

    session.shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


# Largest key set broadcast for a semi join: 2 million race keys is about 100 MB on
# the executors; a load's pending races are bounded by the races of its months (some
# 9,000 a month), so only very wide loads fall back to a shuffle join.
BROADCAST_KEYS_MAX = 2_000_000


def bounded_keys(keys: DataFrame, max_rows: int = BROADCAST_KEYS_MAX) -> DataFrame:
    """Mark a key set for broadcast when its counted rows are within ``max_rows``;
    above that it is joined by shuffle."""
    if keys.count() <= max_rows:
        return F.broadcast(keys)
    return keys


FILTER_BITS = 2**27  # at most 2 million words of 64 bits are broadcast, whatever the number of keys


def possible_keys(df: DataFrame, keys: DataFrame, bits: int = FILTER_BITS) -> DataFrame:
    """Rows of ``df`` whose race key may be among ``keys``, by a bitmap of hashed keys that every task
    gets.  No row of ``keys`` is lost; some others stay, so an exact join has to follow where rows
    are small."""
    spot = F.pmod(F.xxhash64(*KEY), F.lit(bits))
    word, bit = F.floor(spot / 64).alias("_word"), F.pmod(spot, F.lit(64)).cast("int")
    words = keys.select(word, F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("b")).groupBy("_word").agg(F.bit_or("b").alias("_bits"))
    return df.withColumn("_word", word).join(F.broadcast(words), "_word").where(F.getbit("_bits", bit) == 1).drop("_word", "_bits")


def as_timestamp(d) -> _dt.datetime:
    if isinstance(d, _dt.datetime):
        return d
    return _dt.datetime(d.year, d.month, d.day)


# Reference SQL (DuckDB) for ledger_read over view race_ledger.
LEDGER_READ_SQL = r"""
select jcd, hd, rno, bool_or(done) as done, max(saved_at) as saved_at
from race_ledger group by jcd, hd, rno
"""
