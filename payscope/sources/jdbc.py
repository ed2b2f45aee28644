"""Relational database source and sink (JDBC).

The scored merchant table can live in a database with its primary key
``(id, timestamp)``.  Appends run in parallel connections, one per Spark
partition; reads split a time range into parallel ranges of ``timestamp``
and push the range predicate to the database.  Spark's JDBC partitioning
builds ``ts < b1``, ``b1 <= ts < b2`` ... ``ts >= bn OR ts IS NULL``
clauses, so a row on a split boundary is read exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.functions.instants import ts_lit

MERCHANT_DDL = ("CREATE TABLE {table} (id VARCHAR(50) NOT NULL, user_id VARCHAR(50) NOT NULL, "
                "amount NUMERIC(15,2) NOT NULL, merchant_id VARCHAR(50) NOT NULL, "
                "{ts} TIMESTAMP NOT NULL, anomaly_score DOUBLE PRECISION, is_anomaly BOOLEAN, "
                "PRIMARY KEY (id, {ts}))")


def ensure_table(spark: SparkSession, url: str, table: str, ddl: str,
                 properties: dict[str, str] | None = None) -> bool:
    """Create ``table`` with ``ddl`` when it does not exist; True if created.

    Runs one statement over a JDBC connection opened from the driver (Spark's
    writer creates tables without keys, so the key needs explicit DDL).
    """
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in (properties or {}).items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        meta = conn.getMetaData()
        for name in (table, table.upper(), table.lower()):
            rs = meta.getTables(None, None, name, None)
            if rs.next():
                return False
        stmt = conn.createStatement()
        stmt.execute(ddl)
        stmt.close()
        return True
    finally:
        conn.close()


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
               connections: int | None = None, batch_size: int = 1000) -> None:
    """Append rows in parallel connections; a refused row (key clash) fails the job.

    ``connections`` caps the number of parallel writers (``numPartitions``).
    Errors propagate to the caller, which audits and re-raises them.
    """
    opts = dict(properties or {})
    opts.update({"batchsize": str(batch_size)})
    if connections:
        opts["numPartitions"] = str(connections)
    df.write.mode("append").jdbc(url, table, properties=opts)


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
              start: int | None = None, end: int | None = None, ts: str = "timestamp",
              partitions: int = 8) -> DataFrame:
    """Rows with ``start <= ts < end`` (epoch microseconds), read in parallel ranges of ``ts``.

    The range bounds also become a pushed-down filter, so the database
    returns only the requested rows.
    """
    import datetime as dt

    opts = dict(properties or {})
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**opts)
    if start is not None and end is not None and partitions > 1:
        epoch = dt.datetime(1970, 1, 1)
        lower = (epoch + dt.timedelta(microseconds=start)).isoformat(sep=" ")
        upper = (epoch + dt.timedelta(microseconds=end)).isoformat(sep=" ")
        reader = (reader.option("partitionColumn", ts).option("lowerBound", lower)
                  .option("upperBound", upper).option("numPartitions", str(partitions)))
    df = reader.load()
    if start is not None:
        df = df.where(F.col(ts) >= ts_lit(start))
    if end is not None:
        df = df.where(F.col(ts) < ts_lit(end))
    return df
