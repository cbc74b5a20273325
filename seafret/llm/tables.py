"""Helpers for reading corpus tables and materialising intermediate results to shared storage."""

from pyspark.sql import Column, DataFrame, SparkSession

from seafret.session import new_scratch_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the corpus table ``name`` from ``data_dir``, including any extra columns."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def materialise(df: DataFrame, size_of: DataFrame | None = None) -> DataFrame:
    """Write ``df`` to shared storage and read it back, so it runs once and survives executor loss.

    Pass a stored table of similar size as ``size_of`` to coalesce to its partition count. This
    avoids writing one small file per shuffle partition, as those are sized for the whole corpus.
    """
    if size_of is not None:
        df = df.coalesce(size_of.rdd.getNumPartitions() or 1)
    spark = df.sparkSession
    path = new_scratch_path(spark)
    df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def with_group_aggregates(
    df: DataFrame, keys: list[str], *aggregates: Column
) -> DataFrame:
    """Join per-group ``aggregates`` onto a materialised ``df``. Keys must not be null.

    Groups can be of any size. A window would put each group in one task, and so would joining
    directly to the aggregation, because Spark reuses its partitioning. Materialising the aggregates
    first lets Spark split a skewed key.
    """
    return df.join(materialise(df.groupBy(*keys).agg(*aggregates), size_of=df), keys)
