"""The landing folder: one text file per download, written and read by the executors."""

import io
import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_replace, substring_index, unix_micros

from seafret import settings
from seafret.sources.inputs import file_stream
from seafret.sources.versions import arrow_uri, make_folder

# Characters that allow path traversal, hide a file from Spark or are rejected by Hadoop, plus the
# escape character itself.
_UNSAFE_FILE_NAME_PATTERN = re.compile(r"^[._]|[/:%\x00-\x1f]")
_CHUNK_SCHEMA = "file_name string, n_bytes bigint, fetch_order bigint, line_offset bigint, body binary"


def land_files(files: DataFrame, folder: str) -> DataFrame:
    """Write each row's ``body`` to ``folder`` as ``file_name`` and return the other columns.

    Files are written lazily, when the result is computed. Each is renamed into place, overwriting
    any file of the same name, so task retries and reruns are idempotent. A null body produces an
    empty file. Only ``/``, ``:``, ``%``, control characters and a leading ``.`` or ``_`` are
    percent-encoded in the name on disk. The added ``file_uri`` column holds each file's location.
    """
    make_folder(files.sparkSession, folder)
    uri = arrow_uri(files.sparkSession, folder)

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        for batch in batches:
            names = batch["file_name"].to_pylist()
            names = [
                _UNSAFE_FILE_NAME_PATTERN.sub(
                    lambda match: f"%{ord(match[0]):02X}", name
                )
                for name in names
            ]
            for name, body in zip(names, batch["body"]):
                temp_path = f"{root}/_draft-{uuid.uuid4().hex}"
                with fs.open_output_stream(temp_path, compression=None) as out:
                    if body.is_valid:
                        out.write(body.as_buffer())
                fs.move(temp_path, f"{root}/{name}")
            uris = pa.array([f"{uri}/{quote(name)}" for name in names], pa.string())
            yield batch.drop_columns("body").append_column("file_uri", uris)

    return files.mapInArrow(
        write_batches, files.drop("body").withColumn("file_uri", lit("")).schema
    )


def list_landed(spark: SparkSession, folder: str) -> DataFrame:
    """List the non-empty files in ``folder``, using modification time as ``fetch_order``."""
    return _select_file_metadata(spark.read.format("binaryFile").load(folder))


def stream_landed(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the same listing as ``list_landed``, emitting each file once."""
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    return _select_file_metadata(
        file_stream(spark).format("binaryFile").schema(schema).load(folder)
    )


def read_in_chunks(files: DataFrame, n_header_lines: int) -> DataFrame:
    """Read the listed ``files`` in line-aligned chunks to bound memory use per task.

    Each ``body`` starts with its file's first ``n_header_lines`` lines, so it parses as a
    standalone file. Adding ``line_offset`` to a data line's number gives its number in the source
    file. An empty file produces one empty chunk.
    """
    chunk_bytes = settings.LARGE_FILE_BYTES.of(files.sparkSession)

    def iter_chunks(file: dict) -> Iterator[dict]:
        fs, path = FileSystem.from_uri(quote(file.pop("file_uri"), safe=":/%@"))
        with io.BufferedReader(fs.open_input_stream(path)) as stream:
            header = b"".join(stream.readline() for _ in range(n_header_lines))
            n_lines = 0
            while True:
                lines = stream.read(chunk_bytes) + stream.readline()
                yield file | {"line_offset": n_lines, "body": header + lines}
                n_lines += lines.count(b"\n")
                if not stream.peek(1):
                    return

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for chunk in (
            c
            for batch in batches
            for file in batch.to_pylist()
            for c in iter_chunks(file)
        ):
            buffer.append(chunk)
            buffered_bytes += len(chunk["body"])
            if buffered_bytes > chunk_bytes:
                yield pa.RecordBatch.from_pylist(buffer)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer)

    # The listing is tiny compared to its files, so Spark would use too few tasks by default.
    n_tasks = files.sparkSession.sparkContext.defaultParallelism
    files = files.select("file_name", "n_bytes", "fetch_order", "file_uri").repartition(
        n_tasks
    )
    is_large = col("n_bytes") > chunk_bytes
    large_file_chunks = (
        files.filter(is_large)
        .mapInArrow(read_batches, _CHUNK_SCHEMA)
        .repartition("file_name", "line_offset")
    )
    all_chunks = (
        files.filter(~is_large)
        .mapInArrow(read_batches, _CHUNK_SCHEMA)
        .union(large_file_chunks)
    )
    return all_chunks.withColumns(
        {"body": col("body").cast("string"), "is_whole": lit(False)}
    )


def _select_file_metadata(files: DataFrame) -> DataFrame:
    return files.select(
        substring_index("path", "/", -1).alias("file_name"),
        col("length").alias("n_bytes"),
        unix_micros("modificationTime").alias("fetch_order"),
        regexp_replace("_metadata.file_path", "^s3a:", "s3:").alias("file_uri"),
    )
