"""Opening files in shared storage from inside tasks."""

from __future__ import annotations

import re

from pyarrow import fs


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a URI such as file:/x, hdfs://host/x or s3://bucket/x, or of a plain path."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))
