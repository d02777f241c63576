"""Restartable loads into a month-partitioned race store.

A :class:`Store` is a folder holding four tables: ``races`` (the text race table,
Parquet partitioned by year and month of the race date), ``ledger`` (done state per
race key, partitioned by race month), ``manifest`` (the extended race manifest) and
``run_log``.  Every load follows the same order so that a stop at any point is safe:

1. extend the stored manifest with what the listing pages name;
2. choose pending races by an anti join of the manifest against done ledger keys;
3. semi-join the stored pages to those races **before** any HTML is parsed, and
   build only their rows;
4. merge the rows into the month partitions they belong to (rows of other races in
   those months are kept; a checkpoint cuts the lineage before the rewrite);
5. write the ledger last.

Replaying a load finds the same pending races (those still without pages) and
rewrites the same partitions, so a replay changes nothing.
"""

from __future__ import annotations

import dataclasses
import datetime as _dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from racetables import schema
from racetables.functions import text as T
from racetables.operators import assemble as A
from racetables.operators import coverage as C
from racetables.operators import discovery as D
from racetables.operators import pages as P
from racetables.operators import runs as R
from racetables.sources import storage as S

KEY = ["jcd", "hd", "rno"]


@dataclasses.dataclass(frozen=True)
class Store:
    root: str

    @property
    def races(self) -> str:
        return os.path.join(self.root, "races")

    @property
    def ledger(self) -> str:
        return os.path.join(self.root, "ledger")

    @property
    def manifest(self) -> str:
        return os.path.join(self.root, "manifest")

    @property
    def run_log(self) -> str:
        return os.path.join(self.root, "run_log")

    @property
    def csv(self) -> str:
        return os.path.join(self.root, "csv")

    @property
    def typed(self) -> str:
        return os.path.join(self.root, "typed")

    @property
    def typed_ledger(self) -> str:
        return os.path.join(self.root, "typed_ledger")


def stored_rows(spark: SparkSession, store: Store) -> DataFrame:
    return S.read_store(spark, store.races).select(*schema.RACE_COLUMNS)


def stored_ledger(spark: SparkSession, store: Store, seed: DataFrame | None = None) -> DataFrame:
    """The store's ledger, or ``seed`` (ledger rows of earlier loads) while it has none."""
    led = S.read_ledger_store(spark, store.ledger)
    if seed is not None and not S._exists(spark, store.ledger):
        return seed.select(*[f.name for f in schema.LEDGER.fields])
    return led


def stored_manifest(spark: SparkSession, store: Store, seed: DataFrame) -> DataFrame:
    if S._exists(spark, store.manifest):
        return S.read_manifest(spark, store.manifest)
    return seed


def extend_manifest(spark: SparkSession, store: Store, listing_pages: DataFrame,
                    seed_manifest: DataFrame, listed_at: _dt.datetime) -> DataFrame:
    """Union stored keys with discovered races and store the result; stored keys
    are never dropped."""
    current = stored_manifest(spark, store, seed_manifest)
    found = D.race_manifest(listing_pages).select(*KEY, F.lit(listed_at).cast("timestamp").alias("listed_at"))
    merged = current.select(*KEY, "listed_at").unionByName(found).groupBy(*KEY).agg(
        F.min("listed_at").alias("listed_at")
    )
    if S._exists(spark, store.manifest):
        merged = S.materialize(merged)  # rewritten from itself: cut the lineage first
    S.write_manifest(merged, store.manifest)
    return S.read_manifest(spark, store.manifest)


def loadable(race_pages: DataFrame, races: DataFrame) -> DataFrame:
    """The given race keys that have a usable card or result page, i.e. the races a
    load turns into rows."""
    with_pages = P.race_page_keys(race_pages).select(*KEY).distinct()
    return races.select(*KEY).distinct().join(with_pages, KEY, "left_semi")


def rows_for(race_pages: DataFrame, races: DataFrame) -> DataFrame:
    """Race-table rows of the given races only.  Pages are reduced to those races before any HTML
    is parsed, and never shuffled for it: up to ``storage.BROADCAST_KEYS_MAX`` race keys are
    broadcast; of more, a bitmap of fixed size is, and the few other races that pass it are dropped
    after extraction."""
    keyed = P.race_page_keys(race_pages)
    keys = races.select(*KEY).distinct()
    few = keys.count() <= S.BROADCAST_KEYS_MAX
    wanted = keyed.join(F.broadcast(keys), KEY, "left_semi") if few else S.possible_keys(keyed, keys)
    found = A.race_extracts(wanted.select("url", "status", "fetched_at", "html"))
    return A.race_table_from(found if few else found.join(keys, KEY, "left_semi"))


def merge_rows(spark: SparkSession, store: Store, new_rows: DataFrame, replace_months=None) -> None:
    """Merge rows into their month partitions: a stored row is replaced by a new row
    with the same race_id and waku; other stored rows of those months stay.  With
    ``replace_months`` (yyyy-MM), those months are rebuilt from ``new_rows`` alone."""
    # The pages behind the new rows are parsed once.
    new = S.materialize(S.with_year_month(new_rows.select(*schema.RACE_COLUMNS)))
    months = new.select("year", "month").distinct()
    if replace_months:
        rebuilt = spark.createDataFrame(
            [(int(m[:4]), int(m[5:7])) for m in replace_months], "year int, month int"
        )
        months = months.unionByName(rebuilt).distinct()
    if not S._exists(spark, store.races):
        S.write_partitions(new, store.races)
        return
    old, touched = S.read_store(spark, store.races), months.toDF("y", "m")
    # Races without a valid date are in a partition of their own, whose year and month are null.
    old = old.join(touched, old.year.eqNullSafe(touched.y) & old.month.eqNullSafe(touched.m), "left_semi")
    if replace_months:
        old = old.where(~F.format_string("%04d-%02d", "year", "month").isin(*replace_months))
    kept = old.join(new.select("race_id", "waku"), ["race_id", "waku"], "left_anti")
    # The store is rewritten from itself: cut the lineage first.
    merged = S.materialize(kept.unionByName(new))
    if merged.take(1):
        S.write_partitions(merged, store.races)
    if replace_months:
        left = {(r["year"], r["month"]) for r in merged.select("year", "month").distinct().collect()}
        nothing = spark.createDataFrame([], schema.RACE_TABLE)
        for year, month in sorted({(int(m[:4]), int(m[5:7])) for m in replace_months} - left):
            nothing.write.mode("overwrite").parquet(os.path.join(store.races, f"year={year}", f"month={month}"))


def merge_ledger(spark: SparkSession, store: Store, current: DataFrame, updates: DataFrame) -> DataFrame:
    """New ledger state: ``updates`` replace the rows of their keys.  Only the race months of
    the updates are written again."""
    month = F.substring("hd", 1, 6)
    updates = updates.select(*[f.name for f in schema.LEDGER.fields])
    stored = S._exists(spark, store.ledger)
    if stored:
        current = current.withColumn("ym", month).join(updates.select(month.alias("ym")).distinct(), "ym", "left_semi").drop("ym")
    keep = current.join(updates.select(*KEY), KEY, "left_anti")
    merged = S.ledger_state(keep.unionByName(updates))
    if stored:
        merged = S.materialize(merged)  # rewritten from itself: cut the lineage first
    S.write_partitions(merged.withColumn("ym", month), store.ledger, ("ym",))
    return S.read_ledger_store(spark, store.ledger)


def incremental_load(spark: SparkSession, store: Store, race_pages: DataFrame,
                     listing_pages: DataFrame, seed_manifest: DataFrame, seed_ledger: DataFrame,
                     months, as_of: _dt.date, resume: bool = True,
                     saved_at: _dt.datetime | None = None) -> DataFrame:
    """Load the pending races of ``months`` (every month of the extended manifest when
    ``months`` is None) and report progress per month:
    (month, total, done, remaining, is_complete)."""
    saved_at = saved_at or S.as_timestamp(as_of)
    manifest = extend_manifest(spark, store, listing_pages, seed_manifest, saved_at)
    if months is None:
        months = [r[0] for r in manifest.select(T.month_of_hd(F.col("hd"))).distinct().collect()]
    in_scope = manifest.where(D.in_months(F.col("hd"), months)).select(*KEY).distinct()
    ledger = stored_ledger(spark, store, seed_ledger)
    done = C.done_keys(ledger) if resume else spark.createDataFrame([], "jcd string, hd string, rno int")
    pending = in_scope.join(done, KEY, "left_anti")
    rows = rows_for(race_pages, pending)
    merge_rows(spark, store, rows, None if resume else sorted(set(months)))
    loaded = loadable(race_pages, pending)
    updates = loaded.select(*KEY, F.lit(True).alias("done"), F.lit(saved_at).cast("timestamp").alias("saved_at"))
    if not resume:
        # A rebuilt month forgets earlier done state of races it could not load.
        stale = in_scope.join(loaded, KEY, "left_anti").select(
            *KEY, F.lit(False).alias("done"), F.lit(saved_at).cast("timestamp").alias("saved_at"))
        updates = updates.unionByName(stale)
    ledger = merge_ledger(spark, store, ledger, updates)
    return progress(spark, in_scope, ledger, months, as_of)


def progress(spark: SparkSession, in_scope: DataFrame, ledger: DataFrame, months, as_of: _dt.date) -> DataFrame:
    lp = C.load_progress(in_scope, ledger)
    wanted = spark.createDataFrame([(m,) for m in sorted(set(months))], "month string")
    month_start = F.to_date(F.concat("month", F.lit("-01")))
    ended = F.last_day(month_start) < F.lit(as_of)
    return wanted.join(lp, "month", "left").select(
        "month",
        F.coalesce("total", F.lit(0)).cast("long").alias("total"),
        F.coalesce("done", F.lit(0)).cast("long").alias("done"),
        F.coalesce("remaining", F.lit(0)).cast("long").alias("remaining"),
        ((F.coalesce("remaining", F.lit(0)) == 0) & ended).alias("is_complete"),
    )


def ledger_write(spark: SparkSession, store: Store, race_pages: DataFrame, listing_pages: DataFrame,
                 seed_manifest: DataFrame, months, saved_at: _dt.datetime) -> DataFrame:
    """Commit the state of a load of ``months``: race rows first, then the ledger
    (one row per manifest race, done when it has rows), and the manifest."""
    found = D.race_discovery(listing_pages, seed_manifest).where(D.in_months(F.col("hd"), months))
    manifest = S.materialize(found.withColumn("listed_at", F.lit(saved_at).cast("timestamp")))
    keys = manifest.select(*KEY).distinct()
    rows = S.materialize(rows_for(race_pages, keys))
    loaded = loadable(race_pages, keys)
    ledger_rows = keys.join(loaded.withColumn("_l", F.lit(True)), KEY, "left").select(
        *KEY, F.coalesce("_l", F.lit(False)).alias("done"), F.lit(saved_at).cast("timestamp").alias("saved_at")
    )
    S.commit_load(rows, ledger_rows, store.races, store.ledger, manifest, store.manifest)
    return S.read_ledger_store(spark, store.ledger).join(keys, KEY, "left_semi")


def half_month_load(spark: SparkSession, store: Store, race_pages: DataFrame, listing_pages: DataFrame,
                    seed_manifest: DataFrame, seed_ledger: DataFrame, months, saved_at: _dt.datetime) -> DataFrame:
    """Load each month's pending races up to its halfway point, restore the rows of races done
    earlier, and export the months whole.  ``months`` None means every month of the manifest.
    Returns (month, total, taken, loaded, done, remaining, row_count)."""
    keys = extend_manifest(spark, store, listing_pages, seed_manifest, saved_at).select(*KEY).distinct()
    if months is None:
        months = [r[0] for r in keys.select(T.month_of_hd(F.col("hd"))).distinct().collect()]
    keys = S.materialize(keys.where(D.in_months(F.col("hd"), months)))
    ledger = S.materialize(stored_ledger(spark, store, seed_ledger))
    taken = S.materialize(C.pending_quota(keys, ledger, half=True).select(*KEY))
    loaded = S.materialize(loadable(race_pages, taken))
    merge_rows(spark, store, rows_for(race_pages, loaded))
    restore_rows(spark, store, race_pages, ledger.join(keys, KEY, "left_semi"), months)
    updates = loaded.select(*KEY, F.lit(True).alias("done"), F.lit(saved_at).cast("timestamp").alias("saved_at"))
    done = C.done_keys(merge_ledger(spark, store, ledger, updates))
    state = keys
    for name, part in (("taken", taken), ("loaded", loaded), ("done", done)):
        state = state.join(part.select(*KEY).distinct().withColumn(name, F.lit(1)), KEY, "left")
    counts = state.groupBy(T.month_of_hd(F.col("hd")).alias("month")).agg(
        F.count("*").alias("total"), *[F.count(c).alias(c) for c in ("taken", "loaded", "done")])
    written = S.csv_month_sink(stored_rows(spark, store), store.csv, sorted(set(months))).select("month", "row_count")
    return written.join(counts, "month", "left").fillna(0).select(
        "month", "total", "taken", "loaded", "done", (F.col("total") - F.col("done")).alias("remaining"), "row_count")


def _replace(df: DataFrame, path: str, partitions: DataFrame) -> None:
    """Write ``df`` in place of everything stored at ``path``, partition by partition.  ``partitions``
    are the values of the partition columns that ``df`` has; others are emptied once all of ``df`` is
    written, so a stop at any point leaves every partition either old or new."""
    spark, columns = df.sparkSession, partitions.columns
    before = []
    if S._exists(spark, path):
        before = spark.read.schema(df.schema).option("basePath", path).parquet(path).select(*columns).distinct().collect()
    S.write_partitions(df, path, columns)
    nothing = spark.createDataFrame([], df.drop(*columns).schema)
    for row in sorted(set(before) - set(partitions.distinct().collect()), key=str):
        names = [f"{c}={'__HIVE_DEFAULT_PARTITION__' if row[c] is None else row[c]}" for c in columns]
        nothing.write.mode("overwrite").parquet(os.path.join(path, *names))


def restore_rows(spark: SparkSession, store: Store, race_pages: DataFrame, ledger: DataFrame, months) -> None:
    """Add the rows of races of ``months`` that an earlier load did and the store lacks."""
    done = C.done_keys(ledger).where(D.in_months(F.col("hd"), months))
    named = done.withColumn("race_id", T.race_id(F.col("hd"), F.col("jcd"), F.col("rno")))
    missing = S.materialize(named.join(stored_rows(spark, store).select("race_id").distinct(), "race_id", "left_anti"))
    if not missing.isEmpty():
        merge_rows(spark, store, rows_for(race_pages, missing))


def full_rebuild(spark: SparkSession, store: Store, race_pages: DataFrame) -> DataFrame:
    """Typed race store from every stored page, partitioned by year and month (null
    for race dates that are not valid dates), with a ledger marking every race done.
    Returns (year, month, races, row_count) read back from the store."""
    typed = A.typed_race_table(race_pages)
    parts = typed.withColumn("year", F.year("date")).withColumn("month", F.month("date"))
    keys = P.race_page_keys(race_pages)
    date = F.expr("try_to_date(hd, 'yyyyMMdd')")
    _replace(parts, store.typed, keys.select(F.year(date).alias("year"), F.month(date).alias("month")))
    stored = S.read_store(spark, store.typed, schema.TYPED_RACE_TABLE)
    loaded = keys.groupBy(*KEY).agg(F.max("fetched_at").alias("saved_at"))
    led = loaded.select(*KEY, F.lit(True).alias("done"), "saved_at", F.substring("hd", 1, 6).alias("ym"))
    _replace(led, store.typed_ledger, keys.select(F.substring("hd", 1, 6).alias("ym")))
    return stored.groupBy("year", "month").agg(
        F.count_distinct("race_id").alias("races"), F.count("*").alias("row_count")
    )


def refetched_races(race_pages: DataFrame, ledger: DataFrame) -> DataFrame:
    """Done races with a page fetched after they were loaded:
    (race_id, jcd, hd, rno, loaded_at, newest_page_at).  No HTML is parsed."""
    loaded = ledger.where(F.col("done")).groupBy(*KEY).agg(F.max("saved_at").alias("loaded_at"))
    newest = P.race_page_keys(race_pages).groupBy(*KEY).agg(F.max("fetched_at").alias("newest_page_at"))
    return loaded.join(newest, KEY).where(F.col("newest_page_at") > F.col("loaded_at")).select(
        T.race_id(F.col("hd"), F.col("jcd"), F.col("rno")).alias("race_id"), *KEY, "loaded_at", "newest_page_at")


def late_page_upsert(spark: SparkSession, store: Store, race_pages: DataFrame,
                     seed_ledger: DataFrame) -> DataFrame:
    """Re-extract done races whose pages were fetched again after they were loaded and
    replace their rows; the ledger's save time advances to the newest page's.
    Returns (race_id, jcd, hd, rno, loaded_at, newest_page_at) per stale race."""
    ledger = stored_ledger(spark, store, seed_ledger)
    stale = S.materialize(refetched_races(race_pages, ledger))
    rows = rows_for(race_pages, stale)
    merge_rows(spark, store, rows)
    updates = stale.select(*KEY, F.lit(True).alias("done"), F.col("newest_page_at").alias("saved_at"))
    merge_ledger(spark, store, ledger, updates)
    return stale


def load_corrections(race_pages: DataFrame, ledger: DataFrame) -> DataFrame:
    """Every race-table value of a done race that pages fetched after its load changed:
    (race_id, waku, column_name, loaded_value, current_value, loaded_at)."""
    stale = S.materialize(refetched_races(race_pages, ledger).select(*KEY, "loaded_at"))
    keys = S.bounded_keys(stale)
    pages = P.race_page_keys(race_pages).join(keys, KEY, "left_semi").select("url", "status", "fetched_at", "html")
    # A version that the load already had counts for both states of its race.
    states = F.when(F.col("fetched_at") <= F.col("loaded_at"), F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.lit(False)))
    versions = A.page_extracts(pages).join(keys, KEY).withColumn("as_loaded", F.explode(states))
    rows = A.race_table_from(A.pair_pages(versions, "as_loaded", "loaded_at"), "as_loaded", "loaded_at")
    compared = schema.RACE_COLUMNS[schema.RACE_COLUMNS.index("reg_no"):]
    values = F.struct(*compared)
    both = rows.groupBy("race_id", "waku").agg(
        F.max(F.when(F.col("as_loaded"), values)).alias("old"), F.max(F.when(~F.col("as_loaded"), values)).alias("new"),
        F.max("loaded_at").alias("loaded_at"))
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.coalesce(F.col("old")[c], F.lit("")).alias("loaded_value"),
                               F.col("new")[c].alias("current_value")) for c in compared])
    changed = F.filter(pairs, lambda p: p["loaded_value"] != p["current_value"])
    return both.select("race_id", "waku", "loaded_at", F.inline(changed)).select(
        "race_id", "waku", "column_name", "loaded_value", "current_value", "loaded_at")


def import_archive(spark: SparkSession, store: Store, csv_path: str, saved_at: _dt.datetime) -> DataFrame:
    """Bring a folder of month CSVs into the store: values that an earlier tool wrote back with
    guessed types get their text form again, rows go to their months, and the races are marked
    done.  Of rows that repeat a race and lane, the greatest stays.  Returns the imported rows."""
    found = S.restore_text(S.csv_scan(spark, csv_path))
    row = F.max(F.struct(*schema.RACE_COLUMNS)).alias("r")
    rows = S.materialize(found.groupBy("race_id", "waku").agg(row).select("r.*"))
    merge_rows(spark, store, rows)
    hd = F.expr("left(race_id, length(race_id) - length(jcd) - length(format_string('%02d', race_no)))")
    races = rows.select("jcd", hd.alias("hd"), F.col("race_no").alias("rno")).distinct()
    done = races.select(*KEY, F.lit(True).alias("done"), F.lit(saved_at).cast("timestamp").alias("saved_at"))
    merge_ledger(spark, store, stored_ledger(spark, store), done)
    imported = stored_rows(spark, store).join(rows.select("race_id", "waku"), ["race_id", "waku"], "left_semi")
    return imported.select(*schema.RACE_COLUMNS)


def backfill_step(spark: SparkSession, store: Store, race_pages: DataFrame, listing_pages: DataFrame,
                  seed_manifest: DataFrame, seed_ledger: DataFrame, run_history: DataFrame | None,
                  as_of: _dt.date, start: str = "2023-01", forced_year: int | None = None,
                  forced_month: int | None = None) -> DataFrame:
    """Pick the forced or earliest open month, load it, count it and append a run
    record.  Returns (target_month, resumed, race_count, row_count, status)."""
    out_schema = "target_month string, resumed boolean, race_count long, row_count long, status string"
    manifest = D.race_discovery(listing_pages, stored_manifest(spark, store, seed_manifest))
    ledger = stored_ledger(spark, store, seed_ledger)
    status = C.month_status(spark, manifest, ledger, as_of, start)
    if forced_year is not None and forced_month is not None:
        target = f"{forced_year:04d}-{forced_month:02d}"
        row = status.where(F.date_format("month_start", "yyyy-MM") == target).select("state").collect()
        state = row[0][0] if row else "missing"
    else:
        open_months = status.where(F.col("state") != "complete").orderBy("month_start").limit(1).collect()
        if not open_months:
            return spark.createDataFrame([(None, False, 0, 0, "all_done")], out_schema)
        target = open_months[0]["month_start"].strftime("%Y-%m")
        state = open_months[0]["state"]
    resume = state == "partial"
    started = _dt.datetime.now()
    try:
        prog = incremental_load(spark, store, race_pages, listing_pages, seed_manifest, seed_ledger,
                                [target], as_of, resume=resume).collect()
        restore_rows(spark, store, race_pages, stored_ledger(spark, store), [target])
        complete = bool(prog and prog[0]["is_complete"])
        outcome, exit_code, error = ("complete" if complete else "partial"), (0 if complete else 2), None
    except Exception as exc:  # the step reports a failed load instead of raising
        outcome, exit_code, error = "error", 1, f"{type(exc).__name__}: {exc}"
    stored = stored_rows(spark, store).where(F.substring("date", 1, 7) == target)
    counts = stored.agg(F.count_distinct("race_id").alias("r"), F.count("*").alias("n")).collect()[0]
    finished = _dt.datetime.now()
    run_id = int(started.timestamp() * 1000)
    record = spark.createDataFrame(
        [(run_id, started, finished, int(target[:4]), int(target[5:7]), forced_year is not None,
          resume, exit_code, error, None)],
        schema.RUNS,
    )
    summary = spark.createDataFrame([(target, int(counts["r"]), int(counts["n"]))],
                                    "month string, race_count long, row_count long")
    R.append_run_log(R.run_log(record, summary), store.run_log)
    return spark.createDataFrame(
        [(target, resume, int(counts["r"]), int(counts["n"]), outcome)], out_schema
    )


def completable_months(spark: SparkSession, store: Store, race_pages: DataFrame, listing_pages: DataFrame,
                       seed_manifest: DataFrame, seed_ledger: DataFrame, months, as_of: _dt.date,
                       resume: bool = True) -> dict[str, bool]:
    """Whether each month will be complete once loaded: every manifest race of it is
    already done (when resuming) or has a usable page, and the month has ended."""
    manifest = D.race_discovery(listing_pages, stored_manifest(spark, store, seed_manifest))
    in_scope = manifest.where(D.in_months(F.col("hd"), months)).select(*KEY).distinct()
    loadable = P.race_page_keys(race_pages).select(*KEY).distinct()
    if resume:
        loadable = loadable.unionByName(C.done_keys(stored_ledger(spark, store, seed_ledger)))
    left = in_scope.join(loadable.distinct(), KEY, "left_anti").select(T.month_of_hd(F.col("hd")).alias("m"))
    open_months = {r[0] for r in left.distinct().collect()}
    out = {}
    for m in months:
        y, mo = int(m[:4]), int(m[5:7])
        last = (_dt.date(y + mo // 12, mo % 12 + 1, 1) - _dt.timedelta(days=1))
        out[m] = m not in open_months and last < as_of
    return out


def collect_months(spark: SparkSession, store: Store, race_pages: DataFrame, listing_pages: DataFrame,
                   seed_manifest: DataFrame, seed_ledger: DataFrame, year: int, months,
                   as_of: _dt.date, resume: bool = True) -> DataFrame:
    """Load ``months`` of ``year`` in order, export each month's CSV, stop after the
    first incomplete month, and write the year CSV when every requested month was
    processed and complete.  Returns (month, row_count, is_complete, stopped_early).

    Which month stops the run is known before loading (see
    :func:`completable_months`), so the processed months are loaded by one
    incremental load and exported by one write instead of one job chain per month;
    the result is the same as loading them one after another."""
    labels = [f"{year:04d}-{int(m):02d}" for m in sorted(set(months))]
    will = completable_months(spark, store, race_pages, listing_pages, seed_manifest, seed_ledger,
                              labels, as_of, resume)
    process = []
    for label in labels:
        process.append(label)
        if not will[label]:
            break
    prog = {r["month"]: bool(r["is_complete"]) for r in incremental_load(
        spark, store, race_pages, listing_pages, seed_manifest, seed_ledger, process, as_of,
        resume=resume).collect()}
    restore_rows(spark, store, race_pages, stored_ledger(spark, store), process)
    written = {r["month"]: int(r["row_count"]) for r in
               S.csv_month_sink(stored_rows(spark, store), store.csv, process).collect()}
    stopped = len(process) < len(labels)
    done = [(m, written.get(m, 0), prog.get(m, False)) for m in process]
    if not stopped and all(c for _, _, c in done) and len(labels) > 1:
        S.csv_year_sink(stored_rows(spark, store), store.csv, year, [int(l[5:7]) for l in labels], labels)
    return spark.createDataFrame(
        [(m, n, c, stopped) for m, n, c in done],
        "month string, row_count long, is_complete boolean, stopped_early boolean",
    )
