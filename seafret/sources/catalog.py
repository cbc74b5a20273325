"""Register stored tables in the session catalog so they can be queried by name."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, count_if, inline, isnull, lit, struct

from seafret.sources.tables import Table


def qualify_table_name(
    spark: SparkSession, database: str | None, table_name: str
) -> str:
    """Return the qualified table name, creating ``database`` if it does not exist."""
    quoted_db = "`{}`".format(
        (database or spark.catalog.currentDatabase()).replace("`", "``")
    )
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted_db}")
    return f"{quoted_db}.{table_name}"


def publish(table: Table, table_name: str) -> None:
    """Point the external table ``table_name`` at the current data location of ``table``.

    Unless the schema has changed, the switch is atomic, so the table stays readable. Raises if the
    name belongs to a view or managed table, since those are not owned by this project.
    """
    spark, schema, (location,) = table.spark, table.read().schema, table.folders()
    if spark.catalog.tableExists(table_name):
        if spark.catalog.getTable(table_name).tableType != "EXTERNAL":
            raise ValueError(f"{table_name} exists and is not an external table")
        if spark.table(table_name).schema == schema:
            spark.sql(
                f"ALTER TABLE {table_name} SET LOCATION :folder", {"folder": location}
            )
            spark.catalog.refreshTable(table_name)
            return
        spark.sql(f"DROP TABLE {table_name}")
    spark.catalog.createTable(
        table_name, location, "parquet", schema, table.description
    )


def dictionary(spark: SparkSession, table_name: str) -> DataFrame:
    """Build a catalog table's data dictionary: each column's type, description and null count."""
    df = spark.table(table_name)
    entries = (
        struct(
            lit(table_name.rpartition(".")[2]).alias("table_name"),
            lit(field.name).alias("column_name"),
            lit(position).alias("position"),
            lit(field.dataType.simpleString()).alias("data_type"),
            lit(field.metadata.get("comment")).cast("string").alias("description"),
            count("*").alias("n_rows"),
            count_if(isnull(field.name)).alias("n_null"),
        )
        for position, field in enumerate(df.schema, start=1)
    )
    return df.agg(array(*entries).alias("entries")).select(inline("entries"))
