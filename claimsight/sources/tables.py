"""Readers and writers for landing tables, cleaned tables and report record sets.

All readers apply a declared schema, so types never depend on inference and a scan reads
only the columns a plan needs (Parquet column pruning and filter pushdown still apply).
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, StructType

from claimsight.session import materialize
from claimsight.sources.schemas import MASTER_COLUMNS, MASTER_SCHEMA, RAW_SCHEMAS


def _find(pattern: str) -> list:
    """Status of every file or folder that a path or glob names, in whatever store it lies."""
    spark = SparkSession.active()
    target = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = target.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(target)
    return list(found or ())


def path_exists(path: str) -> bool:
    return bool(_find(path))


def raw_files(root: str, name: str) -> str:
    """Where the files of a raw table lie, as a path or glob for batch reads and streams.

    The first that exists of ``<name>.parquet`` with any later deliveries named
    ``<name>-*.parquet`` beside it; CSV extracts ``<name>.csv`` and ``<name>-*.csv``; and the
    folder ``<name>`` of Parquet files. Other files, such as backups, are no part of the table.
    """
    for kind in ("parquet", "csv"):
        files = os.path.join(root, f"{name}{{,-*}}.{kind}")
        if path_exists(files):
            return files
    return os.path.join(root, name)


def raw_version(root: str, names: Iterable[str] = tuple(RAW_SCHEMAS)) -> tuple:
    """Changes when a delivery of a raw table is added, replaced or removed."""
    def state(status) -> tuple:
        path = status.getPath()
        spark = SparkSession.active()
        held = path.getFileSystem(spark._jsc.hadoopConfiguration()).getContentSummary(path)
        return (path.toString(), status.getModificationTime(), held.getFileCount(), held.getLength())
    return tuple(state(found) for name in names for found in _find(raw_files(root, name)))


def read_parquet(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One raw landing table (patients, claims or billing) with its declared schema."""
    path = raw_files(root, name)
    reader = read_extract if path.endswith(".csv") else read_parquet
    return reader(spark, path, RAW_SCHEMAS[name])


def _csv_reader(spark: SparkSession):
    """Standard quoting: text may hold commas, line breaks, backslashes and doubled quotes.

    A file is read from its start to its end by one task, because a line break does not tell
    where a record ends. Large extracts are therefore delivered as many files.
    """
    return spark.read.options(header=True, multiLine=True, quote='"', escape='"',
                              enforceSchema=False)


def _numbered_name(file: Column) -> Column:
    """A file name that sorts by the numbers in it, so part 10 follows part 9."""
    parts = F.regexp_extract_all(file, F.lit(r"(\d+|\D+)"))
    return F.array_join(F.transform(parts, lambda p: F.when(
        p.rlike(r"^\d"), F.lpad(p, 20, "0")).otherwise(p)), "")


def read_extract(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Header CSV extracts in the columns and types of ``schema``, matched by name.

    Empty fields, missing columns and values of another type are null; whole numbers may be
    written as ``1.0``. All files must have the same header. Without a ``load_seq`` column, rows
    are numbered from 1 in the order of the files' names, then of their lines. The typed rows are
    written to the checkpoint folder once, so that later steps don't parse the text again.
    """
    # Told the separator, the reader leaves line breaks in text as they are. In files whose lines
    # end with a carriage return too, it belongs to the last field then.
    text = _csv_reader(spark).option("lineSep", "\n").csv(path)
    *_, last = text.columns
    if last.endswith("\r"):
        text = text.withColumn(last, F.regexp_replace(F.col(f"`{last}`"), "\r\\z", ""))
    text = text.toDF(*[c.lstrip("\ufeff").rstrip("\r") for c in text.columns])

    def column(name: str, dtype: DataType) -> Column:
        if name not in text.columns:
            return F.lit(None).cast(dtype).alias(name)
        value = F.nullif(F.col(f"`{name}`"), F.lit(""))
        if isinstance(dtype, IntegralType):
            value = F.coalesce(value.try_cast(dtype), value.try_cast("double").try_cast(dtype))
        return value.try_cast(dtype).alias(name)
    typed = text.select(*(column(f.name, f.dataType) for f in schema))
    if "load_seq" not in schema.fieldNames() or "load_seq" in text.columns:
        return materialize(typed, "extract")

    lines = materialize(typed.select("*", F.input_file_name().alias("_file"),
                                     F.monotonically_increasing_id().alias("_line")), "extract")
    # One row per file, whose lines follow each other within a task.
    files = lines.groupBy("_file").agg(F.min("_line").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy(_numbered_name(F.col("_file"))).rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("_n").over(earlier), F.lit(0))
    files = materialize(files.select("_file", (before - F.col("_first") + 1).alias("_shift")), "files")
    return lines.join(files, "_file").withColumn(
        "load_seq", F.col("_line") + F.col("_shift")).select(*schema.fieldNames())


def read_raw_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: read_raw(spark, root, name) for name in RAW_SCHEMAS}


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None,
             date_format: str = "yyyy-MM-dd") -> DataFrame:
    """Header CSV scan. An empty field is null. Without a schema, types are inferred."""
    reader = _csv_reader(spark).option("dateFormat", date_format)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def read_master(spark: SparkSession, path: str) -> DataFrame:
    """A written master table: Parquet with its own types, or header CSV with the dates
    parsed as ``yyyy-MM-dd``."""
    if path.rstrip("/").endswith(".csv"):
        return read_csv(spark, path, MASTER_SCHEMA)
    return read_parquet(spark, path).select(*MASTER_COLUMNS)


def write_csv(df: DataFrame, path: str, compression: str = "none") -> None:
    """Overwrite a header CSV folder, in the order of the rows. Quotes in text are doubled, as
    other tools expect, and white space around values is kept. Files may be compressed, for
    example with ``gzip``; the readers unpack them."""
    df.write.mode("overwrite").options(
        header=True, quoteAll=True, escape='"', emptyValue="", ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False, compression=compression).csv(path)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Overwrite a Parquet table. The previous content is replaced as a whole, so a rerun
    after a failure leaves exactly one complete copy."""
    writer = df.write.mode("overwrite").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_records(df: DataFrame, path: str) -> None:
    """Write a named record set as JSON lines, keeping null fields and never writing NaN."""
    cleaned = df.select([
        F.when(~F.isnan(F.col(f.name)), F.col(f.name)).alias(f.name)
        if f.dataType.typeName() in ("double", "float") else F.col(f.name)
        for f in df.schema.fields
    ])
    (cleaned.coalesce(1).write.mode("overwrite")
     .option("ignoreNullFields", False).json(path))


def read_records(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Load a record set written by :func:`write_records`."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def write_reports(reports: dict[str, DataFrame], path: str) -> None:
    """Write several named record sets under one folder, one JSON record set each."""
    for name, df in reports.items():
        write_records(df, f"{path.rstrip('/')}/{name}")


def read_report(spark: SparkSession, path: str, name: str,
                schema: StructType | None = None) -> DataFrame:
    """Load one named record set written by :func:`write_reports`."""
    return read_records(spark, f"{path.rstrip('/')}/{name}", schema)
