"""Reading corpus tables and cutting lineage at expensive steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsieve.session import join, run_folder


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The corpus table `name` in `folder`."""
    return spark.read.parquet(join(folder, f"{name}.parquet"))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` once under the shared checkpoint folder and read it back.

    Later steps then reread files instead of repeating the work, also when an
    executor is lost.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def texts(docs: DataFrame) -> DataFrame:
    """doc_id (long) and text (null as empty), the columns most operators need."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))


def fresh(name: str, df: DataFrame) -> str:
    """`name`, lengthened until no column of `df` has it (case ignored)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
