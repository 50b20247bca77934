"""Reading tables and writing intermediate ones to the cluster's shared folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from learnlytics.session import new_run_dir

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


@contextmanager
def settings(spark: SparkSession, **values: str) -> Iterator[None]:
    """Session settings, dots written as two underscores, that hold inside the block."""
    names = {k.replace("__", "."): v for k, v in values.items()}
    before = {k: spark.conf.get(k, None) for k in names}
    for k, v in names.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def shuffle_files_removed(spark: SparkSession):
    """Have Spark delete the shuffle files of each query run inside the block as soon as it ends."""
    return settings(spark, **{SHUFFLE_CLEANUP: "true"})


def save(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` below the shared folder and read it back.

    Later steps start from the written table: a lost executor costs the
    running step only, and the plan does not grow from step to step.
    """
    path = new_run_dir(df.sparkSession, job)
    with shuffle_files_removed(df.sparkSession):
        df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
