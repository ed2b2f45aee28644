"""Date-partitioned Parquet stores for scored rows.

Layout: one folder per UTC ``event_date``; inside a date, files are range
partitioned and sorted by ``(user_id, timestamp)`` so that Parquet min/max
statistics let per-user and time-range reads skip row groups.  Range
partitioning on ``(event_date, user_id, timestamp)`` also splits a hot date
or a hot user across several writer tasks instead of one.

Appends add files to a date.  A rewrite of a date never touches them: it
writes a new version of the date aside, with a list of the files that the
version stands in for, and puts it in place with one rename.  Readers take a
date's newest version and the files appended since, so they see the old rows
or the new ones, and rows that a stream appends during a rewrite stay.
Replaced files are kept for readers that still use them; ``replaced_files``
lists what may be removed later.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.functions.envelope import utc_date
from payscope.operators.scoring import filter_anomalies
from payscope.session import file_system

DATE = "event_date"
QUARANTINE_SCHEMA = ("topic string, partition int, offset long, broker_time timestamp, violations array<string>, "
                     "value binary, batch string")
VERSION = "_version-"
#: In a version's folder: names of the date's files that it stands in for.
STANDS_FOR = "_stands_for"


@dataclass
class DateFiles:
    """Files of one date: the newest version's number, what it stands for, and files appended since."""

    version: int = 0
    replaced: list[str] = field(default_factory=list)
    appended: list[str] = field(default_factory=list)

    def names(self) -> list[str]:
        """What a reader reads."""
        return [*([f"{VERSION}{self.version}"] if self.version else []), *self.appended]


def date_files(spark: SparkSession, path: str, by: str = DATE) -> dict[str, DateFiles]:
    """The files that make up each date now, by folder name; each date is listed once.

    Tables partitioned by another column, such as the quarantine, have versions in the same way.
    """
    fs, root = file_system(spark, path)
    dates = {}
    for name in [e.getPath().getName() for e in fs.listStatus(root)] if fs.exists(root) else []:
        if name.startswith(f"{by}="):
            inside = [e.getPath().getName() for e in fs.listStatus(file_system(spark, f"{path}/{name}")[1])]
            version = max((int(n.removeprefix(VERSION)) for n in inside if n.startswith(VERSION)), default=0)
            replaced = _read_lines(spark, f"{path}/{name}/{VERSION}{version}/{STANDS_FOR}") if version else []
            dates[name] = DateFiles(version, replaced, sorted({n for n in inside if n[0] not in "._"}.difference(replaced)))
    return dates


def _read_lines(spark: SparkSession, path: str) -> list[str]:
    fs, file = file_system(spark, path)
    stream = fs.open(file)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8").split("\n")[:-1]
    finally:
        stream.close()


def _put_in_place(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder; fails where the target exists, so of two rewrites of a date only one succeeds."""
    sc = spark.sparkContext
    hadoop = sc._jvm.org.apache.hadoop.fs
    fs, old = file_system(spark, source)
    old = fs.makeQualified(old)
    no_options = sc._gateway.new_array(getattr(hadoop, "Options$Rename"), 0)
    hadoop.FileContext.getFileContext(old.toUri(), sc._jsc.hadoopConfiguration()).rename(
        old, fs.makeQualified(hadoop.Path(target)), no_options)


def read_files(spark: SparkSession, path: str, dates: dict[str, DateFiles]) -> DataFrame:
    """Rows of exactly the given files, whatever is appended or rewritten meanwhile."""
    paths = [f"{path}/{name}/{file}" for name, now in dates.items() for file in now.names()]
    return _dated(spark.read.option("basePath", path).parquet(*paths))


def replace_dates(rows: DataFrame, path: str, dates: dict[str, DateFiles], by: str = DATE, whole: bool = False) -> None:
    """Let sorted ``rows`` stand in for the given files of their dates, one date after the other.

    Dates without rows keep their files, unless ``whole`` says that nothing is left of them.
    A stop in between leaves some dates new and the others old; running the
    whole rewrite again completes it.
    """
    spark = rows.sparkSession
    stage = f"{path}/_staged-{uuid.uuid4().hex[:12]}"
    rows.write.partitionBy(by).parquet(stage)
    fs, folder = file_system(spark, stage)
    written = [n for n in (e.getPath().getName() for e in fs.listStatus(folder)) if n.startswith(f"{by}=")]
    for name in sorted({*written, *(dates if whole else ())}):
        old = dates.get(name, DateFiles())
        stands_for = fs.create(file_system(spark, f"{stage}/{name}/{STANDS_FOR}")[1], False)
        stands_for.write(bytearray("".join(f"{n}\n" for n in [*old.replaced, *old.appended]).encode()))
        stands_for.close()
        fs.mkdirs(file_system(spark, f"{path}/{name}")[1])
        _put_in_place(spark, f"{stage}/{name}", f"{path}/{name}/{VERSION}{old.version + 1}")
    fs.delete(folder, True)


def replaced_files(spark: SparkSession, path: str) -> list[str]:
    """Files and older versions that no new reader uses."""
    return [f"{path}/{name}/{file}" for name, now in date_files(spark, path).items()
            for file in [*now.replaced, *(f"{VERSION}{v}" for v in range(1, now.version))]]


def compact_store(spark: SparkSession, path: str, rows_per_file: int = 1_000_000) -> None:
    """Rewrite each date into at most one file per ``rows_per_file`` rows (rounded up), sorted by user and time.

    A large date is dealt out by a hash of user and time, so that a user with
    many rows does not end up in one task.
    """
    dates = date_files(spark, path)
    if not dates:
        return
    rows = read_files(spark, path, dates)
    # One row per calendar day.
    files = rows.groupBy(F.col(DATE).alias("_date")).agg(F.ceil(F.count(F.lit(1)) / rows_per_file).alias("_files"))
    order = [DATE, "user_id", "timestamp"]
    dealt = rows.join(F.broadcast(files), F.col(DATE).eqNullSafe(F.col("_date"))).withColumn(
        "_file", F.pmod(F.xxhash64("user_id", "timestamp"), "_files"))
    replace_dates(dealt.repartition(DATE, "_file").sortWithinPartitions(*order).select(*rows.columns), path, dates)


def with_event_date(df: DataFrame, ts: str = "timestamp") -> DataFrame:
    """Add ``event_date``, the UTC calendar date of ``ts``."""
    return df.withColumn(DATE, utc_date(F.col(ts)))


def write_timeseries(df: DataFrame, path: str, mode: str = "overwrite",
                     sort_by: Sequence[str] = ("user_id", "timestamp"), balance: bool = True,
                     find_by: str | None = None) -> None:
    """Write rows into ``path`` partitioned by ``event_date``, sorted by ``sort_by``.

    ``mode="overwrite"`` replaces only the dates present in ``df``, each at once;
    ``mode="append"`` adds files.  ``balance`` range-partitions the rows
    first (a sampling pass, worth it for bulk writes, and it splits a hot
    date over several writers); micro-batch appends rebalance by date
    instead: one file per date of a small batch, several tasks for a large one.
    Reads of single values of ``find_by`` skip row groups by a Bloom filter.
    """
    dated = df if DATE in df.columns else with_event_date(df)
    order = [DATE, *sort_by]
    laid = dated.repartitionByRange(*order) if balance else dated.hint("rebalance", DATE)
    laid = laid.sortWithinPartitions(*order)
    present = date_files(df.sparkSession, path) if mode == "overwrite" else {}
    if present:
        replace_dates(laid, path, present)
        return
    options = {f"parquet.bloom.filter.enabled#{find_by}": "true"} if find_by else {}
    (laid.write.mode(mode).option("partitionOverwriteMode", "dynamic").options(**options)
     .partitionBy(DATE).parquet(path))


def write_anomaly_table(df: DataFrame, path: str) -> None:
    """Replace the side table at ``path`` by the flagged rows of ``df``, in the same layout.

    The table is replaced as a whole, so a date without flags left goes too.
    """
    dated = with_event_date(filter_anomalies(df))
    order = [DATE, "user_id", "timestamp"]
    (dated.repartitionByRange(*order).sortWithinPartitions(*order).write.mode("overwrite")
     .option("partitionOverwriteMode", "static").partitionBy(DATE).parquet(path))


def store_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a readable table."""
    fs, folder = file_system(spark, path)
    return fs.exists(folder) and any(
        not entry.getPath().getName().startswith((".", "_")) for entry in fs.listStatus(folder))


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """Read a store; ``event_date`` comes back as a date partition column."""
    dates = date_files(spark, path)
    if any(now.version for now in dates.values()):
        return read_files(spark, path, dates)
    return _dated(spark.read.option("basePath", path).parquet(path))


def _dated(rows: DataFrame) -> DataFrame:
    """Spark infers text for the folder names when a year has more than four digits, hence the cast."""
    if dict(rows.dtypes).get(DATE, "date") == "date":
        return rows
    return rows.withColumn(DATE, F.col(DATE).cast("date"))


def upsert_by_key(spark: SparkSession, path: str, updates: DataFrame,
                  key: Sequence[str] = ("id", "timestamp"), ts: str = "timestamp") -> None:
    """Insert or replace rows of a date-partitioned store by key.

    Only the dates the updates touch are read (a semi-join on the partition
    column, which dynamic partition pruning turns into a folder filter) and
    written again, once, as new versions of these dates.
    """
    dated = with_event_date(updates.drop(DATE), ts) if ts in updates.columns else updates
    present = date_files(spark, path)
    if not present:
        write_timeseries(dated, path)
        return
    touched = dated.select(DATE).distinct()
    current = read_files(spark, path, present).join(F.broadcast(touched), DATE, "left_semi")
    merged = current.join(dated.select(*key), list(key), "left_anti").select(*dated.columns).unionByName(dated)
    order = [DATE, "user_id", "timestamp"]
    replace_dates(merged.repartitionByRange(*order).sortWithinPartitions(*order), path, present)


def read_quarantine(spark: SparkSession, path: str, batches: dict[str, DateFiles] | None = None) -> DataFrame:
    """Quarantined records with the ``batch`` that rejected them; the table may be empty."""
    batches = date_files(spark, path, "batch") if batches is None else batches
    paths = [f"{path}/{name}/{file}" for name, now in batches.items() for file in now.names()]
    if not paths:
        return spark.createDataFrame([], QUARANTINE_SCHEMA)
    return spark.read.schema(QUARANTINE_SCHEMA).option("basePath", path).parquet(*paths)


def write_quarantine(rejected: DataFrame, path: str, label: str) -> None:
    """Write one run's or micro-batch's rejected records to ``path/batch=<label>``.

    The folder is overwritten, so replaying a batch (or re-running a
    backfill with the same label) leaves its rejected records once.
    """
    rejected.write.mode("overwrite").parquet(f"{path}/batch={label}")
