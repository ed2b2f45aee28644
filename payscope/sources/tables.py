"""Reading the stored tables of a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables: str, name: str) -> str:
    """Location of table ``name`` (one Parquet file or folder) under ``tables``."""
    return f"{tables.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Batch read of a stored table."""
    return spark.read.parquet(table_path(tables, name))


def is_single_file(spark: SparkSession, path: str) -> bool:
    """True when ``path`` names one file rather than a folder."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def stream_files(spark: SparkSession, path: str, schema, format: str = "parquet",
                 options: dict[str, str] | None = None) -> DataFrame:
    """Files under ``path`` as a stream; a single file streams through its folder.

    A file stream source watches a folder, so a single file is read as its
    parent folder filtered to that file name.
    """
    reader = spark.readStream.schema(schema).format(format).options(**(options or {}))
    if is_single_file(spark, path):
        parent, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).load(parent)
    return reader.load(path)


def stream_table(spark: SparkSession, tables: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A stored table read as a stream of appended files."""
    schema = read_table(spark, tables, name).schema
    opts = {"maxFilesPerTrigger": str(max_files_per_trigger)} if max_files_per_trigger else {}
    return stream_files(spark, table_path(tables, name), schema, "parquet", opts)
