"""Readers for the input tables, each a Parquet file or folder with a declared schema."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, raise_error, when
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from seafret import settings
from seafret.schemas import RAW_COLUMNS, TABLE_SCHEMAS

# The weather service controls the raw report schema. A column dropped upstream would read as null,
# just like an empty value. Using a sentinel as the column default makes the two distinguishable.
_RAW_REPORTS_TABLE = "raw_reports"
_MISSING_COLUMN_SENTINEL = "'\uffff column absent'"


def require_columns(df: DataFrame, columns: Iterable[str], source_name: str) -> None:
    """Raise ``ValueError`` if ``df`` is missing any of ``columns``."""
    present = set(df.columns)
    missing = [name for name in columns if name not in present]
    if missing:
        raise ValueError(f"{source_name} lacks the columns {', '.join(missing)}")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``. Raise if any raw report file is missing a column."""
    path = f"{data_dir}/{name}.parquet"
    if name == _RAW_REPORTS_TABLE:
        # The sentinel sorts above all real values, so footer statistics prune complete files.
        incomplete_df = (
            spark.read.schema(_raw_reports_schema())
            .parquet(path)
            .filter(_has_missing_column())
        )
        if error_message := incomplete_df.agg(
            F.min(_missing_columns_message())
        ).first()[0]:
            raise ValueError(error_message)
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream the table, reading each file once, with the same validation as ``read_table``."""
    # File streams require a folder or a glob; the glob also matches a single-file table.
    pattern = f"{data_dir}/{{{name}.parquet}}"
    if name != _RAW_REPORTS_TABLE:
        return file_stream(spark).schema(TABLE_SCHEMAS[name]).parquet(pattern)
    reports = file_stream(spark).schema(_raw_reports_schema()).parquet(pattern)
    is_complete = when(
        _has_missing_column(), raise_error(_missing_columns_message())
    ).otherwise(True)
    return reports.filter(is_complete)


def file_stream(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader that caps micro-batch size and accepts new files of any age."""
    return spark.readStream.options(
        maxBytesPerTrigger=settings.BATCH_BYTES.of(spark), maxFileAge="36500d"
    )


def _raw_reports_schema() -> StructType:
    schema = StructType.fromDDL(TABLE_SCHEMAS[_RAW_REPORTS_TABLE])
    for column in RAW_COLUMNS:
        schema[column].metadata = {"EXISTS_DEFAULT": _MISSING_COLUMN_SENTINEL}
    return schema


def _has_missing_column() -> Column:
    return expr(
        " OR ".join(f"{column} = {_MISSING_COLUMN_SENTINEL}" for column in RAW_COLUMNS)
    )


def _missing_columns_message() -> Column:
    missing_sql = ", ".join(
        f"if({column} = {_MISSING_COLUMN_SENTINEL}, '{column}', null)"
        for column in RAW_COLUMNS
    )
    return expr(
        f"_metadata.file_path || ' lacks the columns ' || concat_ws(', ', {missing_sql})"
    )
