"""Select successful station file downloads and parse them into report rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    date_format,
    format_string,
    isnotnull,
    isnull,
    lit,
    md5,
    octet_length,
    posexplode_outer,
    replace,
    row_number,
    split,
    struct,
    when,
    xxhash64,
)

from seafret import settings
from seafret.functions.cells import is_blank
from seafret.functions.expressions import evaluate_once
from seafret.operators import cleaning, corrections
from seafret.schemas import CLEAN_COLUMNS, RAW_COLUMNS

# Retry limit and response format of the weather service.
MAX_ATTEMPTS = 6
ERROR_PREFIX = "ERROR"
PREAMBLE_LINES = 5
HEAD_LINES = PREAMBLE_LINES + 1
FILE_TIME_FORMAT = "yyyyMMddHHmm"

REQUEST_KEY = ("station", "range_start", "range_end")

_LINE_POSITION_COLUMNS = ("fetch_order", "file_name", "line_number")
_HEADER = ",".join(RAW_COLUMNS)
_HEADER_PATTERN = rf"\A(?:[^\n]*+\n){{{PREAMBLE_LINES}}}{_HEADER}(?:\r?\n|\z)"


def select_accepted_downloads(attempts: DataFrame) -> DataFrame:
    """Return one row per request with the first successful response in its first six attempts.

    An empty response counts as successful. If every attempt failed, ``accepted_id`` is null and
    ``body`` is empty.
    """
    is_success = ~col("body").startswith(ERROR_PREFIX)
    attempt_window = Window.partitionBy(*REQUEST_KEY).orderBy("attempt_id")
    response = when(is_success, struct("attempt", "attempt_id", "body"))
    start, end = (
        date_format(col(day).cast("timestamp_ntz"), FILE_TIME_FORMAT)
        for day in REQUEST_KEY[1:]
    )
    body = coalesce("accepted.body", lit(""))
    return (
        attempts.withColumn("attempt", row_number().over(attempt_window))
        .filter(col("attempt") <= MAX_ATTEMPTS)
        .groupBy(*REQUEST_KEY)
        .agg(F.min(response).alias("accepted"), F.max("attempt").alias("tried"))
        .select(
            *REQUEST_KEY,
            format_string("%s_%s_%s.csv", "station", start, end).alias("file_name"),
            col("accepted.attempt_id").alias("accepted_id"),
            coalesce("accepted.attempt", "tried").alias("attempts"),
            octet_length(body).cast("bigint").alias("n_bytes"),
            md5(body).alias("content_md5"),
            body.alias("body"),
        )
    )


def attempts_to_files(attempts: DataFrame) -> DataFrame:
    """Convert each download attempt to a single unsplit file row named after its attempt id."""
    return attempts.select(
        concat(col("attempt_id").cast("string"), lit(".csv")).alias("file_name"),
        coalesce(octet_length("body"), lit(0)).cast("bigint").alias("n_bytes"),
        col("attempt_id").alias("fetch_order"),
        lit(0).alias("line_offset"),
        lit(True).alias("is_whole"),
        "body",
    )


def parse_clean_rows(files: DataFrame) -> DataFrame:
    """Parse each valid line of the accepted files into its source position and 21 clean columns."""
    return cleaning.clean(
        _parse_report_lines(files).filter("is_complete"), _LINE_POSITION_COLUMNS
    )


def to_deduplicated_readings(files: DataFrame) -> DataFrame:
    """Deduplicate by station and timestamp, keeping the last clean line of the latest download."""
    lines = parse_clean_rows(files).withColumn("place", struct(*_LINE_POSITION_COLUMNS))
    latest_df = corrections.newest_versions(lines, "place")
    reading_id = xxhash64("place.file_name", "place.line_number")
    return latest_df.select(reading_id.alias("reading_id"), *CLEAN_COLUMNS)


def find_rejected_files_and_lines(
    files: DataFrame, needs_time: bool = False
) -> DataFrame:
    """Return rejected files and lines with a ``reason``. ``line_number`` is null for files."""
    kind = when(isnull("refusal"), "rejected_line").otherwise("refused_file")
    reason = coalesce(
        "refusal",
        when(~col("is_complete"), "field_count").when(
            cleaning.is_rejected(), "bad_cell"
        ),
        when(lit(needs_time) & is_blank(col("valid")), "untimed"),
    )
    return (
        _parse_report_lines(files)
        .select(
            kind.alias("kind"),
            "file_name",
            reason.alias("reason"),
            "line_number",
            "line",
        )
        .filter(isnotnull("reason"))
    )


def _parse_report_lines(files: DataFrame) -> DataFrame:
    """Split data lines into the 32 raw columns, first repartitioning large unsplit files."""
    threshold_bytes = settings.LARGE_FILE_BYTES.of(files.sparkSession)
    is_large = col("is_whole") & (col("n_bytes") > threshold_bytes)
    lines = _extract_data_lines(files.filter(~is_large)).unionByName(
        _extract_data_lines(files.filter(is_large)).repartition(
            "file_name", "line_number"
        )
    )
    return lines.withColumn("cells", evaluate_once(split("line", ","))).selectExpr(
        *lines.columns,
        f"size(cells) = {len(RAW_COLUMNS)} AS is_complete",
        *(f"get(cells, {index}) AS {name}" for index, name in enumerate(RAW_COLUMNS)),
    )


def _extract_data_lines(files: DataFrame) -> DataFrame:
    """Return the non-empty lines after each file's header.

    A rejected file yields a single row with the reason in ``refusal``.
    """
    body = col("body")
    rejection_reason = (
        when(is_blank(body), "empty")
        .when(body.startswith(ERROR_PREFIX), "error_answer")
        .when(~body.rlike(_HEADER_PATTERN), "bad_header")
    )
    lines = when(isnull("refusal"), split(replace(body, lit("\r\n"), lit("\n")), "\n"))
    is_data_line = (col("line_number") >= HEAD_LINES) & (col("line") != "")
    return (
        files.withColumn("refusal", rejection_reason)
        .select("*", posexplode_outer(lines).alias("line_number", "line"))
        .filter(isnotnull("refusal") & (col("line_offset") == 0) | is_data_line)
        .withColumn(
            "line_number", col("line_offset").cast("bigint") + col("line_number") + 1
        )
        .select(*_LINE_POSITION_COLUMNS, "refusal", "line")
    )
