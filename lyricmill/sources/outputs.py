"""Outputs that are replaced by publishing a new version, never by deleting the old one.

    <output>/v000001/..., _DONE     superseded
    <output>/v000002/...            left by an interrupted run, and ignored
    <output>/v000003/..., _DONE     current

Spark's overwrite mode clears a folder before writing, so a failure in between loses the data.
Publishing is atomic: readers see either the complete old version or the complete new one, even on
object stores, which lack atomic folder renames. Each output supports only one writer at a time.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lyricmill.locations import Location
from lyricmill.scratch import new_scratch_path

DONE_MARKER = "_DONE"

_VERSION_NAME_PATTERN = re.compile(r"v(?P<number>[0-9]{6,})(?:-(?P<tag>.+))?")


@dataclass(frozen=True, order=True)
class Version:
    """A numbered version folder of an output. The tag is an optional label set by the writer."""

    number: int
    tag: str
    path: str


@dataclass(frozen=True)
class Output:
    """A folder of numbered versions. `output / "name"` returns a nested output."""

    spark: SparkSession
    path: str

    @classmethod
    def at(cls, spark: SparkSession, path: str | None) -> Output:
        """Return the output at `path` or, if unset, a scratch output deleted on process exit."""
        return cls(spark, str(path) if path else new_scratch_path(spark, "output"))

    def __truediv__(self, name: str) -> Output:
        return Output(self.spark, f"{self.path}/{name}")

    def publish(self, write: Callable[[str], object], tag: str = "") -> str:
        """Call `write` with a new version path, commit it as current and return the path."""
        next_number = (
            max((version.number for version in self._started()), default=0) + 1
        )
        path = f"{self.path}/v{next_number:06d}" + (f"-{tag}" if tag else "")
        write(path)
        Location(self.spark, f"{path}/{DONE_MARKER}").write_text("")
        return path

    def publish_table(self, df: DataFrame) -> DataFrame:
        """Publish a DataFrame as Parquet and read it back."""
        return self.spark.read.schema(df.schema).parquet(self.publish(df.write.parquet))

    def finished(self) -> Iterator[Version]:
        """Yield the committed versions, newest first."""
        for version in sorted(self._started(), reverse=True):
            if Location(self.spark, f"{version.path}/{DONE_MARKER}").exists():
                yield version

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return next(self.finished(), None) is not None

    def current(self) -> str:
        """Return the path of the latest committed version."""
        for version in self.finished():
            return version.path
        raise FileNotFoundError(f"no finished version in {self.path}")

    def read_table(self, schema: str) -> DataFrame:
        """Read the current version of an output written by `publish_table`."""
        return self.spark.read.schema(schema).parquet(self.current())

    def _started(self) -> Iterator[Version]:
        for name in Location(self.spark, self.path).names():
            if match := _VERSION_NAME_PATTERN.fullmatch(name):
                yield Version(
                    int(match["number"]), match["tag"] or "", f"{self.path}/{name}"
                )
