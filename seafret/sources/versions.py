"""Atomic commits, so that an interrupted job never exposes partial output to readers.

Every write goes to a new folder. Once it completes, a small numbered JSON file commits it as the
current version. Nothing is overwritten or deleted, so a job can read a table while writing its
next version, and restarts need no cleanup. Each location supports only one writer at a time.
"""

import json
import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class VersionLog:
    """A log of numbered commit records under ``root``, on any file system Spark can write to."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = str(root).rstrip("/")
        self._newest = 0
        self._files, self._location = _resolve_hadoop_path(spark, self.root)

    def new_folder(self) -> str:
        """Return a unique data folder path, relative to ``root``."""
        return f"data/{uuid.uuid4().hex}"

    def subfolders(self, folder: str) -> list[str]:
        """List the names of the direct subfolders of ``folder``, which is relative to ``root``."""
        entries = self._files.listStatus(self._path(folder))
        return [entry.getPath().getName() for entry in entries if entry.isDirectory()]

    def newest_number(self) -> int:
        """Return the current version number, or 0 before the first commit."""
        # A long-running stream accumulates many commit records, so list them only once.
        if not self._newest and (
            sorted_entries := self._files.globStatus(self._path("versions/*.json"))
        ):
            self._newest = int(
                sorted_entries[-1].getPath().getName().removesuffix(".json")
            )
        while self._files.exists(self._record_path(self._newest + 1)):
            self._newest += 1
        return self._newest

    def record(self, version: int | None = None) -> dict | None:
        """Return the record for ``version`` (default: current), or None before the first commit."""
        version = version or self.newest_number()
        if not version:
            return None
        stream = self._files.open(self._record_path(version))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def publish(self, record: dict) -> int:
        """Commit ``record`` with a single rename and return the new version number."""
        version = self.newest_number() + 1
        temp_path = self._path(f"_draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path)
        try:
            stream.write(json.dumps(record | {"version": version}).encode())
        finally:
            stream.close()
        self._files.mkdirs(self._path("versions"))
        if not self._files.rename(temp_path, self._record_path(version)):
            raise OSError(f"could not publish version {version} of {self.root}")
        return version

    def _record_path(self, version: int) -> JavaObject:
        return self._path(f"versions/{version:012d}.json")

    def _path(self, relative_path: str) -> JavaObject:
        return self._location.suffix(f"/{relative_path}")


def make_folder(spark: SparkSession, path: str) -> None:
    """Create the folder ``path`` if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def arrow_uri(spark: SparkSession, path: str) -> str:
    """Convert a Spark ``path`` to an absolute URI that Arrow can open on the executors."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return (
        fs.makeQualified(hadoop_path)
        .toUri()
        .toASCIIString()
        .replace("s3a://", "s3://", 1)
    )


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
