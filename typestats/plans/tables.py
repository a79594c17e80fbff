"""Loading the result-log tables of a folder (``<folder>/<name>.parquet``)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from typestats.operators.merge import merge_history
from typestats.schema import HISTORY_COLUMNS, KEY
from typestats.session import tune
from typestats.sources.archive import read_latest
from typestats.sources.exports import read_exports_validated


class Tables:
    """The four tables of a result log: the archive, export lines, export manifest and packed rows.

    With ``saved``, a folder of archive versions, the history is the newest
    complete version there, and tests whose export files are gone still count.
    """

    def __init__(self, spark: SparkSession, folder: str, saved: str | None = None):
        tune(spark)
        self.saved = saved
        self.spark = spark
        self.folder = folder.rstrip("/")

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    @property
    def archive(self) -> DataFrame:
        return self.table("result_archive")

    @property
    def export_lines(self) -> DataFrame:
        return self.table("export_lines")

    @property
    def export_files(self) -> DataFrame:
        return self.table("export_files")

    @property
    def packed(self) -> DataFrame:
        return self.table("packed_results")

    def export_rows(self) -> DataFrame:
        return read_exports_validated(self.export_lines, self.export_files)

    def archive_history(self, columns: Sequence[str] = HISTORY_COLUMNS) -> DataFrame:
        """The archive alone made one row per id, as the merge would; only the named columns are read."""
        return merge_history(self.archive, None, columns=columns)

    def history(self, columns: Sequence[str] = HISTORY_COLUMNS) -> DataFrame:
        """The merged history, one row per test, with the id and the named columns.

        That is the saved archive if there is one, else the archive table merged with all export files.
        """
        if self.saved is None:
            return merge_history(self.archive, self.export_rows(), columns=columns)
        version = read_latest(self.spark, self.saved)
        if version is None:
            raise FileNotFoundError(f"no complete archive version in {self.saved}")
        return version.select(KEY, *[c for c in columns if c != KEY])
