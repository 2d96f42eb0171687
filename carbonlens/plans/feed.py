"""The daily delta feed: validation, current state, incremental loads and audit.

A feed line is a new value for a (country, year, source) key. Lines are
valid when the country (after exact alias mapping) is listed or is World, the
source (after exact alias mapping) is one of the 18 source names, and the
year is present. No trimming or case folding: 'Wind ' is not 'wind'.

Most jobs here are order-independent and so run as one set-based Spark plan:
the newest revision per key is a ``max`` aggregate (combined map-side, safe
for a key that holds a third of the feed), per-file counters are aggregates
joined to a running sum over the (small) table of files, and the audit trail
is a per-key window over the key's own revisions.

The change-time delta load is the exception: which lines a file contributes
depends on the target's greatest change time after all earlier files; see
``delta_load``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carbonlens.functions import names
from carbonlens.operators.rows import keep_greatest, keep_least
from carbonlens.operators.scan import running_max_before
from carbonlens.plans.warehouse import SOURCES, WORLD
from carbonlens.session import checkpoint_root
from carbonlens.sources import schemas
from carbonlens.sources.store import TableStore
from carbonlens.sources.tables import RawTables

KEY = ["country", "year", "source"]
VALUES = ["consumption", "production", "co2emissions"]
FACT = schemas.FEED_FACT_COLUMNS
# Newest revision first: change time (null is oldest), then load time, then line id.
NEWEST = ["changed_at", "loaded_at", "record_id"]
# First arrival first: load time, then line id.
FIRST_ARRIVAL = ["loaded_at", "record_id"]


# ---------------------------------------------------------------- validation

def with_canonical_names(feed: DataFrame, aliases: DataFrame) -> DataFrame:
    """Adds ``__country`` and ``__source``: the canonical names of the raw ones."""
    df = names.canonicalize(feed, "country", aliases, names.COUNTRY, output="__country")
    return names.canonicalize(df, "source", aliases, names.SOURCE, output="__source")


def _sql_list(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def with_reasons(feed: DataFrame, country_codes: DataFrame, aliases: DataFrame) -> DataFrame:
    """Each feed line with ``reasons`` (the sorted rules it breaks) and ``__valid``.

    The rules are one SQL select list over the line and its canonical names.
    Whether a line is valid depends on country, source and year alone; rules on
    other columns are left out where ``feed`` does not have these columns.
    """
    df = with_canonical_names(feed, aliases)
    codes = country_codes.selectExpr("country AS __listed", "true AS __is_listed")
    df = df.join(codes, F.expr("__country = __listed"), "left")
    known_country = f"(__is_listed IS NOT NULL OR __country = '{WORLD}')"
    known_source = f"__source IN ({_sql_list(SOURCES)})"
    checks = {
        "missing_changed_at": "changed_at IS NULL",
        "missing_country": "country IS NULL",
        "missing_source": "source IS NULL",
        "missing_year": "year IS NULL",
        "negative_value": "coalesce(consumption < 0 OR production < 0, false)",
        "unknown_country": f"country IS NOT NULL AND NOT {known_country}",
        "unknown_source": f"source IS NOT NULL AND NOT coalesce({known_source}, false)",
    }
    needed = {"missing_changed_at": {"changed_at"}, "negative_value": {"consumption", "production"}}
    reasons = ", ".join(f"CASE WHEN {cond} THEN '{name}' END" for name, cond in sorted(checks.items())
                        if needed.get(name, set()) <= set(feed.columns))
    valid = (f"coalesce(country IS NOT NULL AND {known_country} AND source IS NOT NULL AND {known_source} "
             f"AND year IS NOT NULL, false)")
    return df.selectExpr(*[names.quote(c) for c in feed.columns], "__country", "__source",
                         f"array_compact(array({reasons})) AS reasons", f"{valid} AS __valid")


def valid_lines(feed: DataFrame, country_codes: DataFrame, aliases: DataFrame) -> DataFrame:
    """Valid lines with canonical country and source names (raw columns otherwise)."""
    df = with_reasons(feed, country_codes, aliases).where("__valid")
    return df.selectExpr(*[f"__{c} AS {c}" if c in ("country", "source") else names.quote(c)
                           for c in feed.columns])


def distinct_lines(feed: DataFrame) -> DataFrame:
    """Exact repeats once; lines sharing (file_name, record_id) are copies."""
    return feed.dropDuplicates(["file_name", "record_id"])


# ---------------------------------------------------------------- current state

def latest_revision(valid: DataFrame) -> DataFrame:
    """One row per key: the newest revision (change time, then load time, then line id)."""
    return keep_greatest(valid.select(*FACT, "loaded_at"), KEY, NEWEST).select(*FACT)


def first_arrivals(valid: DataFrame) -> DataFrame:
    """One row per key: the line that arrived first (load time, then line id)."""
    return keep_least(valid.select(*FACT, "loaded_at", "file_name"), KEY, FIRST_ARRIVAL)


# ---------------------------------------------------------------- audit

def applied_lines(valid: DataFrame) -> DataFrame:
    """Valid lines as an upsert applies them: a replayed line id counts once, where it arrived first.

    Load time and file lead the columns, and so decide between the copies of a line.
    """
    leading = ["record_id", "loaded_at", "file_name"]
    return keep_least(valid.select(*leading, *[c for c in valid.columns if c not in leading]), ["record_id"], [])


def with_held_rows(lines: DataFrame, held: DataFrame | None = None) -> DataFrame:
    """Each applied line with ``__held``: the row that the target held for its key before the line.

    Lines are applied per key in (loaded_at, record_id) order. The row held
    before a line is the newest of the key's earlier lines: a running
    ``max`` over the key's lines, computed as a skew-safe ordered scan (a key
    with very many revisions is scanned by many tasks).

    ``held`` has one row per key that the target held before all these lines; by
    default the target was empty.
    """
    lines = lines.select(*APPLIED, "changed_by", F.lit(True).alias("__new"))
    if held is not None:
        lines = lines.unionByName(held.withColumn("__new", F.lit(False)), allowMissingColumns=True)
    revision = F.struct(*[F.col(c) for c in NEWEST], *[F.col(v).alias(v) for v in VALUES])
    return running_max_before(lines, KEY, ["__new", *FIRST_ARRIVAL], revision, "__held").where("__new")


def audit_changes(lines: DataFrame) -> DataFrame:
    """Every insert and every value-changing update an upsert makes, line by line.

    ``lines`` have the row held before each. A line inserts when it is the key's
    first, and updates when it is newer than the held row and changes a value
    (nulls compare equal).
    """
    newer = F.struct(*[F.col(c) for c in NEWEST]) > F.struct(*[F.col(f"__held.{c}") for c in NEWEST])
    changed = ~(F.col("consumption").eqNullSafe(F.col("__held.consumption"))
                & F.col("production").eqNullSafe(F.col("__held.production"))
                & F.col("co2emissions").eqNullSafe(F.col("__held.co2emissions")))
    action = (F.when(F.col("__held").isNull(), F.lit("insert"))
              .when(newer & changed, F.lit("update")))
    out = lines.select("*", action.alias("action")).where(F.col("action").isNotNull())
    return out.select("record_id", *KEY, "action",
                      *[F.col(f"__held.{v}").alias(f"old_{v}") for v in VALUES],
                      *[F.col(v).alias(f"new_{v}") for v in VALUES],
                      "changed_by", "changed_at")


APPLIED = [*KEY, *VALUES, *NEWEST]


def extend_audit(store: TableStore, valid: DataFrame) -> DataFrame:
    """Continue the stored audit trail with lines that arrived later; return the whole trail.

    Beside the trail, ``store`` keeps every applied line. Lines applied before are
    skipped, and only the keys that the new lines name are looked up. If a run
    stops between the two writes, the next one adds no audit row again.
    """
    applied = store.read("feed_applied", T.StructType([valid.schema[c] for c in APPLIED]))
    new = applied_lines(valid).join(applied.select("record_id"), "record_id", "left_anti")
    held = keep_greatest(applied.join(new.select(*KEY), KEY, "left_semi"), KEY, NEWEST)
    # The scan inside is stored once; the trail and the applied lines are both taken from it.
    lines = with_held_rows(new, held)
    trail = extend(store, "feed_audit", audit_changes(lines), ["record_id"])
    store.append(lines.select(*APPLIED), "feed_applied")
    return trail


def extend(store: TableStore, name: str, rows: DataFrame, keys: list[str]) -> DataFrame:
    """Append the rows whose ``keys`` the stored table ``name`` lacks; return the table."""
    held = store.read(name, rows.schema).select(*keys)
    store.append(rows.join(held, keys, "left_anti").select(*rows.columns), name)
    return store.publish(name, store.path(name), rows)


# ---------------------------------------------------------------- per-file reports

def file_watermarks(valid: DataFrame) -> DataFrame:
    """Per file: the greatest change time of valid lines in all earlier files.

    Files are few next to lines: the running maximum is a window over one
    row per file.
    """
    per_file = valid.groupBy("file_name").agg(F.max("changed_at").alias("__max"))
    w = Window.orderBy("file_name").rowsBetween(Window.unboundedPreceding, -1)
    return per_file.select("file_name", F.max("__max").over(w).alias("watermark"))


def late_rows(valid: DataFrame) -> DataFrame:
    """Valid lines whose change time is not later than their file's watermark."""
    lines = distinct_lines(valid)
    marks = file_watermarks(valid).where(F.col("watermark").isNotNull())
    late = lines.join(marks, "file_name").where(
        F.col("changed_at").isNotNull() & (F.col("changed_at") <= F.col("watermark")))
    lag = (F.unix_micros("watermark") - F.unix_micros("changed_at")) / F.lit(3.6e9)
    return late.select("record_id", "file_name", *KEY, "changed_at", "watermark", lag.alias("lag_hours"))


def load_log(feed: DataFrame, valid: DataFrame) -> DataFrame:
    """Per file: lines read, valid lines, keys it inserted (first arrival wins), target size after."""
    read = feed.groupBy("file_name").agg(F.count(F.lit(1)).alias("rows_read"))
    ok = valid.groupBy("file_name").agg(F.count(F.lit(1)).alias("rows_valid"))
    inserted = (first_arrivals(valid).groupBy("file_name")
                .agg(F.count(F.lit(1)).alias("rows_inserted")))
    files = (read.join(ok, "file_name", "left").join(inserted, "file_name", "left")
             .na.fill(0, ["rows_valid", "rows_inserted"]))
    running = Window.orderBy("file_name").rowsBetween(Window.unboundedPreceding, 0)
    return files.select("file_name", "rows_read", "rows_valid", "rows_inserted",
                        F.sum("rows_inserted").over(running).cast("long").alias("table_rows"))


def replays(feed: DataFrame) -> DataFrame:
    """Line ids delivered in more than one file, and whether the copies agree."""
    content = F.struct(*[F.col(c) for c in KEY + VALUES + ["changed_at", "changed_by"]])
    per_id = feed.groupBy("record_id").agg(
        F.count_distinct("file_name").cast("int").alias("files"),
        F.min("file_name").alias("first_file"), F.max("file_name").alias("last_file"),
        F.min(content).eqNullSafe(F.max(content)).alias("identical"))
    return per_id.where(F.col("files") > 1).select(
        "record_id", "files", "first_file", "last_file", "identical")


def source_outliers(valid: DataFrame, accuracy: int = 10000, k: float = 1.5) -> DataFrame:
    """Per source: approximate quartiles, 1.5 IQR fences and the exact count outside them.

    ``percentile_approx`` merges bounded sketches; its rank error is at most
    n / accuracy. Outliers are then counted exactly against the fences.
    """
    values = distinct_lines(valid).where(F.col("consumption").isNotNull()).select("source", "consumption")
    fences = values.groupBy("source").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("consumption", [0.25, 0.75], accuracy).alias("__q"))
    fences = fences.select("source", "rows", F.col("__q")[0].alias("q1"), F.col("__q")[1].alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    fences = fences.select("*", (F.col("q1") - k * iqr).alias("lower_fence"),
                           (F.col("q3") + k * iqr).alias("upper_fence"))
    # Valid lines have one of the 18 fixed source names, so the fences are at most 18 rows.
    counted = values.join(F.broadcast(fences.select("source", "lower_fence", "upper_fence")), "source").groupBy("source").agg(
        F.count(F.when((F.col("consumption") < F.col("lower_fence"))
                       | (F.col("consumption") > F.col("upper_fence")), 1)).alias("outliers"))
    return fences.join(counted, "source").select("source", "rows", "q1", "q3", "lower_fence", "upper_fence",
                                                 "outliers")


def daily_profile(feed: DataFrame, log2_size: int = 14) -> DataFrame:
    """Per file: exact line count, approximate distinct countries and distinct keys.

    One aggregation with a sketch for each distinct count. Sketches of
    2**``log2_size`` registers are as good as exact for small counts and stay
    within about 2% for large ones, so files of every size are treated alike.
    Keys with a null part are not counted.
    """
    whole = F.col("country").isNotNull() & F.col("year").isNotNull() & F.col("source").isNotNull()
    hashed = {"countries": F.when(F.col("country").isNotNull(), F.xxhash64("country")), "keys": F.when(whole, F.xxhash64(*KEY))}
    return feed.groupBy("file_name").agg(F.count(F.lit(1)).alias("rows"), *[
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(v, log2_size)), F.lit(0)).cast("long").alias(k) for k, v in hashed.items()])


# ---------------------------------------------------------------- change-time delta load

DELTA_LOAD_COLUMNS = FACT + ["file_name"]


def load_delta_file(target: DataFrame, lines: DataFrame) -> DataFrame:
    """One daily load: the rows one file appends to the target.

    Lines whose change time is later than the target's greatest change time
    (every line with a change time while the target is empty); per key the
    line with the least load time, then line id; only keys not yet in the
    target. Loading the same file again appends nothing.
    """
    mark = target.agg(F.max("changed_at")).scalar()
    fresh = lines.where(F.col("changed_at").isNotNull() & (mark.isNull() | (F.col("changed_at") > mark)))
    picked = keep_least(fresh.select(*DELTA_LOAD_COLUMNS, "loaded_at"), KEY, FIRST_ARRIVAL)
    return picked.join(target.select(*KEY), KEY, "left_anti").select(*DELTA_LOAD_COLUMNS)


LOAD_LOG = "file_name string, rows_read long, rows_valid long, rows_inserted long, table_rows long"


def load_daily_file(store: TableStore, feed: DataFrame, valid: DataFrame, file_name: str,
                    target: str = "feed_daily_target", log: str = "feed_daily_log") -> None:
    """Load one delta file into the stored target and add its line to the load log.

    ``store`` names the history that the daily loads extend. A file in the log
    is not loaded again. If a load stops between the two writes, the next try
    appends nothing more to the target and counts what the first one inserted.
    """
    of_file, schema = F.col("file_name") == file_name, delta_load_schema(valid)
    if not store.read(log, LOAD_LOG).where(of_file).isEmpty():
        return
    store.append(load_delta_file(store.read(target, schema), valid.where(of_file)), target)
    read = feed.where(of_file).agg(F.count("*").alias("rows_read"))
    ok = valid.where(of_file).agg(F.count("*").alias("rows_valid"))
    held = store.read(target, schema).agg(F.count_if(of_file).alias("rows_inserted"), F.count("*").alias("table_rows"))
    entry = read.crossJoin(ok).crossJoin(held).withColumn("file_name", F.lit(file_name))
    store.append(entry.select("file_name", "rows_read", "rows_valid", "rows_inserted", "table_rows").coalesce(1), log)


def _inserted_under(lines: DataFrame, marks: DataFrame) -> DataFrame:
    """Rows the daily loads insert if each file's watermark is given by ``marks``.

    A key is inserted by its first file holding a line later than that
    file's watermark, with that file's least (load time, line id) such line.
    """
    fresh = lines.join(marks, "file_name").where(
        F.col("watermark").isNull() | (F.col("changed_at") > F.col("watermark")))
    return keep_least(fresh.select(*DELTA_LOAD_COLUMNS, "loaded_at"), KEY, ["file_name", *FIRST_ARRIVAL])


def _marks_after(files: DataFrame, inserted: DataFrame) -> DataFrame:
    """Watermark before each file: the greatest change time inserted by earlier files."""
    per_file = inserted.groupBy("file_name").agg(F.max("changed_at").alias("__top"))
    earlier = Window.orderBy("file_name").rowsBetween(Window.unboundedPreceding, -1)
    return (files.join(per_file, "file_name", "left")
            .select("file_name", F.max("__top").over(earlier).alias("watermark")))


def delta_load(valid: DataFrame, max_passes: int | None = None) -> DataFrame:
    """Every daily change-time delta load, in file order, from an empty target.

    A file's watermark depends on what the earlier files inserted, and what a
    file inserts depends on its watermark. The watermark of file f depends
    only on files before f, so the recurrence has exactly one fixed point,
    and iterating it from any start settles the first k files after k passes.
    Each pass is one parallel plan over all lines (a broadcastable per-file
    table joined to the lines, a per-key minimum, a per-file maximum and a
    running maximum over the one-row-per-file table); the loop stops when a
    pass leaves every watermark unchanged, which proves the result equals
    loading the files one at a time. It starts from the greatest change time
    of all earlier lines, an upper bound that typically settles in a few
    passes. Only one number per pass (how many watermarks changed) reaches
    the driver.
    """
    spark = valid.sparkSession
    checkpoint_root(spark)
    lines = valid.where(F.col("changed_at").isNotNull()).select(*DELTA_LOAD_COLUMNS, "loaded_at").checkpoint()
    files = valid.select("file_name").distinct().checkpoint()
    per_file = lines.groupBy("file_name").agg(F.max("changed_at").alias("__top"))
    earlier = Window.orderBy("file_name").rowsBetween(Window.unboundedPreceding, -1)
    marks = (files.join(per_file, "file_name", "left")
             .select("file_name", F.max("__top").over(earlier).alias("watermark")).checkpoint())
    limit = max_passes or files.count() + 1
    for _ in range(limit):
        nxt = _marks_after(files, _inserted_under(lines, marks)).checkpoint()
        changed = (nxt.alias("n").join(marks.alias("m"), "file_name")
                   .where(~F.col("n.watermark").eqNullSafe(F.col("m.watermark"))).count())
        marks = nxt
        if changed == 0:
            break
    else:
        raise RuntimeError("delta load watermarks did not settle")
    return _inserted_under(lines, marks).select(*DELTA_LOAD_COLUMNS)


# ---------------------------------------------------------------- jobs

def _feed(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    raw = RawTables(spark, data_dir)
    return raw.energy_deltas, valid_lines(raw.energy_deltas, raw.country_codes, raw.name_aliases)


def run_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the current-state fact from all files; replaces the stored table."""
    _, valid = _feed(spark, data_dir)
    return TableStore.for_session(spark).write_parquet(latest_revision(valid), "feed_current")


def upsert_into_log(store: TableStore, log: str, delta: DataFrame) -> None:
    """Merge ``delta`` into the append-only revision log ``log``.

    Only rows newer than the key's stored revision are appended, so merging
    the same delta again appends nothing. The stored revisions are looked up
    with a semi join on the delta's keys; the log is partitioned by year, so
    dynamic partition pruning keeps the scan to the years the delta touches.
    """
    cols = FACT + ["loaded_at"]
    best = keep_greatest(delta.select(*cols), KEY, NEWEST)
    stored = store.read(log, upsert_log_schema(delta)).join(best.select(*KEY), KEY, "left_semi")
    current = stored.groupBy(*KEY).agg(F.max(F.struct(*[F.col(c) for c in NEWEST])).alias("__stored"))
    newer = F.col("__stored").isNull() | (F.struct(*[F.col(c) for c in NEWEST]) > F.col("__stored"))
    store.append(best.join(current, KEY, "left").where(newer).select(*cols), log, partition_by=["year"])


def upsert_log_schema(valid: DataFrame) -> T.StructType:
    return T.StructType([valid.schema[c] for c in FACT + ["loaded_at"]])


def file_merges(valid: DataFrame) -> DataFrame:
    """What merging each file into the fact writes, in file order: its new keys and newer revisions.

    Each key is first reduced to the newest line of every file, so the window over
    a key's files holds at most one row per file, however often the key changes.
    """
    columns, newest = [*FACT, "loaded_at", "file_name"], F.struct(*[F.col(c) for c in NEWEST])
    best = keep_greatest(valid.select(*columns), [*KEY, "file_name"], NEWEST)
    earlier = Window.partitionBy(*KEY).orderBy("file_name").rowsBetween(Window.unboundedPreceding, -1)
    held = best.withColumn("__held", F.max(newest).over(earlier))
    return held.where(F.col("__held").isNull() | (newest > F.col("__held"))).select(*columns)


# Jobs that extend stored tables take the name of a history. Without one, a job
# replays the feed into empty tables; with one, later runs add what is new.

def run_fact_upsert(spark: SparkSession, data_dir: str, history: str | None = None) -> DataFrame:
    """Merge every file into the stored fact and return its current rows.

    The fact is kept as the merges of all files, one after the other; a file
    merged before adds nothing. The current table is the newest revision per key.
    """
    _, valid = _feed(spark, data_dir)
    store = TableStore.for_session(spark, history=history)
    merges = extend(store, "feed_file_merges", file_merges(valid), [*KEY, "file_name"])
    return store.write_parquet(latest_revision(merges), "feed_upsert_target")


def run_audit_changes(spark: SparkSession, data_dir: str, history: str | None = None) -> DataFrame:
    """The audit trail of the upsert, kept in an audit table beside the target."""
    _, valid = _feed(spark, data_dir)
    return extend_audit(TableStore.for_session(spark, history=history), valid)


def run_load_log(spark: SparkSession, data_dir: str, history: str | None = None) -> DataFrame:
    """The stored load log, with one line for each file loaded so far."""
    return extend(TableStore.for_session(spark, history=history), "feed_load_log", load_log(*_feed(spark, data_dir)), ["file_name"])


def run_late_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    _, valid = _feed(spark, data_dir)
    return late_rows(valid)


def run_feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good lines go onward, bad lines with reasons to a quarantine table."""
    raw = RawTables(spark, data_dir)
    checked = with_reasons(distinct_lines(raw.energy_deltas), raw.country_codes, raw.name_aliases)
    store = TableStore.for_session(spark)
    feed_cols = raw.energy_deltas.columns
    store.write_parquet(checked.where(F.size("reasons") == 0).select(*feed_cols), "feed_good")
    bad = store.write_parquet(checked.where(F.size("reasons") > 0).select(*feed_cols, "reasons"),
                              "feed_quarantine")
    return bad.select("record_id", "file_name", "reasons")


def run_feed_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    return replays(RawTables(spark, data_dir).energy_deltas)


def run_outlier_flags_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    _, valid = _feed(spark, data_dir)
    return source_outliers(valid)


def run_feed_daily_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_profile(RawTables(spark, data_dir).energy_deltas)


def run_feed_delta_load(spark: SparkSession, data_dir: str, history: str | None = None) -> DataFrame:
    """Every daily delta load so far, appended to the stored target; return the target."""
    _, valid = _feed(spark, data_dir)
    return extend(TableStore.for_session(spark, history=history), "feed_delta_target", delta_load(valid), KEY)


def delta_load_schema(valid: DataFrame):
    return T.StructType([valid.schema[c] for c in DELTA_LOAD_COLUMNS])
