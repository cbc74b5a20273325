"""Versioned tables that are overwritten in full, and the job workspace that holds them."""

import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from seafret.session import new_scratch_path
from seafret.sources.versions import VersionLog

# These options make CSV round-trip losslessly: whitespace, quotes, line breaks and microseconds
# are preserved in any session time zone. Multi-line files are not splittable, so the number of
# records per file is capped instead.
_FORMAT_OPTIONS = {
    "parquet": {},
    "csv": {
        "header": "true",
        "multiLine": "true",
        "lineSep": "\n",
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "timeZone": "UTC",
        "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSxxx",
        "maxRecordsPerFile": "2000000",
    },
}


class Table:
    """A versioned table with atomic commits, so readers always see a consistent snapshot."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._versions = VersionLog(spark, root)
        self.root = self._versions.root

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self.version > 0

    @property
    def version(self) -> int:
        """The current version, equal to the number of committed writes."""
        return self._versions.newest_number()

    @property
    def description(self) -> str | None:
        """The description supplied when the table was written."""
        return self._current().get("description")

    def folders(self) -> list[str]:
        """Return the data folders of the current version."""
        record = self._current()
        return self._folders(record, record["partitions"])

    def superseded_folders(self) -> list[str]:
        """List folders left by old or aborted writes, for a retention job run between writes."""
        in_use = {
            folder.removeprefix(f"{self.root}/").split("/")[1]
            for folder in self.folders()
        }
        all_folders = self._versions.subfolders("data")
        return [
            f"{self.root}/data/{name}" for name in all_folders if name not in in_use
        ]

    def read(self, version: int | None = None) -> DataFrame:
        """Read a snapshot of ``version`` (default: current) that later writes do not affect."""
        if version is not None and not 1 <= version <= self.version:
            raise ValueError(f"{self.root} has no version {version}")
        record = self._versions.record(version) if version else self._current()
        return self._load(record, record["partitions"])

    def replace(
        self, rows: DataFrame, file_format: str = "parquet", **kwargs: object
    ) -> DataFrame:
        """Overwrite the table using ``store`` and read it back."""
        self.store(rows, file_format, **kwargs)
        return self.read()

    def store(
        self,
        rows: DataFrame,
        file_format: str = "parquet",
        folder_by: Sequence[str] = (),
        description: str | None = None,
    ) -> None:
        """Overwrite the table with ``rows``."""
        folder = self._write(rows, file_format, folder_by)
        self._versions.publish(
            {
                "format": file_format,
                "schema": rows.schema.jsonValue(),
                "description": description,
                "partitions": {"all": [folder]},
            }
        )

    def _current(self) -> dict:
        record = self._versions.record()
        if record is None:
            raise FileNotFoundError(f"no table has been written to {self.root}")
        return record

    def _write(
        self, rows: DataFrame, file_format: str, folder_by: Sequence[str]
    ) -> str:
        folder = self._versions.new_folder()
        writer = rows.write.format(file_format).options(**_FORMAT_OPTIONS[file_format])
        writer.partitionBy(*folder_by).save(f"{self.root}/{folder}")
        return folder

    def _folders(self, record: dict, partitions: Iterable[str]) -> list[str]:
        return [
            f"{self.root}/{folder}"
            for partition in partitions
            for folder in record["partitions"].get(partition, ())
        ]

    def _load(self, record: dict, partitions: Iterable[str]) -> DataFrame:
        return (
            self.spark.read.format(record["format"])
            .options(**_FORMAT_OPTIONS[record["format"]])
            .schema(StructType.fromJson(record["schema"]))
            .load(self._folders(record, partitions))
        )


class Workspace:
    """A job's output folder: ``out_dir``, or a new folder under ``spark.checkpoint.dir``."""

    def __init__(self, spark: SparkSession, out_dir: str | None = None):
        self.spark = spark
        self.root = str(out_dir).rstrip("/") if out_dir else new_scratch_path(spark)

    def path(self, name: str) -> str:
        """Return the path of the output ``name``."""
        return f"{self.root}/{name}"

    def new_folder(self, name: str) -> str:
        """Return a new, unique path under ``name``."""
        return f"{self.path(name)}/{uuid.uuid4().hex}"

    def table(self, name: str) -> Table:
        """Return the table ``name``, which need not exist yet."""
        return Table(self.spark, self.path(name))
