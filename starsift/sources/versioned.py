"""Versioned Parquet tables with atomic commits, so readers never see a partial write."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starsift import storage
from starsift.errors import ResultNotReadyError
from starsift.sources.files import SUCCESS_MARKER_OPTIONS


class VersionStore:
    """Numbered Parquet directories under one path. ``_SUCCESS`` marks a version as committed."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._schema: StructType | None = None
        self._written = storage.ManagedDirectories(spark)

    def numbers(self) -> list[int]:
        """Return the committed version numbers in ascending order."""
        markers = storage.glob_files(self._spark, self._path, "v*/_SUCCESS")
        return sorted(
            int(marker.uri.split("/")[-2].removeprefix("v")) for marker in markers
        )

    def write(self, version: int, rows: DataFrame) -> None:
        """Write ``rows`` as ``version``, overwriting any earlier attempt."""
        self._save(rows, self._written.claim(self._folder(version)))
        self._schema = rows.schema

    def discard_before(self, version: int) -> None:
        """Delete earlier versions written by this instance, keeping those from other runs."""
        self._written.release(self._folder(v) for v in self.numbers() if v < version)

    def read(self, versions: Sequence[int], **options) -> DataFrame:
        """Read the union of the given versions."""
        if not versions:
            raise ResultNotReadyError(f"nothing has been stored at {self._path} yet")
        reader = (
            self._spark.read.schema(self._schema) if self._schema else self._spark.read
        )
        rows = reader.parquet(*map(self._folder, versions), **options)
        self._schema = rows.schema
        return rows

    def read_latest(self) -> DataFrame:
        """Read the latest committed version."""
        return self.read(self.numbers()[-1:])

    def read_all(self) -> DataFrame:
        """Read the union of all committed versions."""
        return self.read(self.numbers())

    def _save(self, rows: DataFrame, folder: str) -> None:
        rows.write.mode("overwrite").options(**SUCCESS_MARKER_OPTIONS).parquet(folder)

    def _folder(self, version: int) -> str:
        return storage.join(self._path, f"v{version:08d}")
