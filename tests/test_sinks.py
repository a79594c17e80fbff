"""Text outputs of one file per user or name (all lines are made up for the test)."""

from __future__ import annotations

import os

from typestats.plans import jobs


def test_written_archive_is_read_back_from_its_files_once(spark, tables_dir):
    back = jobs.archive_as_export_csv(spark, tables_dir)
    assert all(file.endswith(".parquet") for file in back.inputFiles())
