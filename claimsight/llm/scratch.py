"""Intermediate tables of an operator, removed once it has its result."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from claimsight.session import checkpoint_dir

Save = Callable[[DataFrame, str], DataFrame]


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Save]:
    """Gives a function that writes a DataFrame as a table and reads it back.

    The tables lie in a new folder of the shared checkpoint folder, so they outlive lost
    executors. The folder is removed at the end of the block: what is needed later must be
    written elsewhere before.
    """
    folder = f"{checkpoint_dir(spark)}/scratch-{uuid.uuid4().hex}"

    def save(df: DataFrame, name: str) -> DataFrame:
        path = f"{folder}/{name}-{uuid.uuid4().hex}"
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)
    try:
        yield save
    finally:
        own = spark._jvm.org.apache.hadoop.fs.Path(folder)
        own.getFileSystem(spark._jsc.hadoopConfiguration()).delete(own, True)
