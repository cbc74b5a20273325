"""Tests for catalog tables and views that SQL queries can reference by name."""

from seafret.plans import labels, modelling, warehouse
from tests.comparison import assert_matches_sql
from tests.faults import stopped_before_publishing
from tests.rows import make_dataframe, parse_pacific_time, reading


def test_catalog_tables_resolve_to_latest_complete_build(
    spark, sample_dir, out_dir, tmp_path
):
    spark.sql(f"CREATE DATABASE fog LOCATION '{tmp_path}'")
    readings_df = make_dataframe(
        spark,
        "readings",
        [reading(parse_pacific_time("2024-01-01 19:00")), reading(None, temp_f=None)],
    )
    readings_df.write.saveAsTable("fog.few")
    metadata_df = warehouse.publish_catalog_tables(
        spark, sample_dir, out_dir, "fog.few", "fog"
    )
    temp_f_metadata = metadata_df.filter(
        "table_name = 'staging' AND column_name = 'temp_f'"
    ).first()
    assert temp_f_metadata[2:] == (6, "double", "Temperature in Fahrenheit", 2, 1)
    assert "evening" in spark.catalog.getTable("fog.training").description

    with stopped_before_publishing("training"):
        warehouse.publish_catalog_tables(spark, sample_dir, out_dir, database="fog")
    assert spark.sql("SELECT * FROM fog.staging").count() == 2

    warehouse.publish_catalog_tables(
        spark, "unused", out_dir, f"{sample_dir}/readings.parquet", "fog"
    )
    assert_matches_sql(
        spark.sql("SELECT * FROM fog.training"), sample_dir, "training_table"
    )
    predictions_df = modelling.train_logistic(
        spark, "unused", training_table="fog.training"
    )
    assert predictions_df.count() == spark.table("fog.training").dropna().count()


def test_evening_candidates_is_temp_view_over_readings(spark, sample_dir):
    labels.evening_candidates_view(spark, sample_dir)
    assert spark.catalog.getTable("evening_candidates").isTemporary
    (input_file,) = spark.table("evening_candidates").inputFiles()
    assert input_file.endswith("readings.parquet")
