"""Plain files in the session's shared folder, written and read by tasks."""

from __future__ import annotations

import re

from pyarrow import fs


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder given as a path or URI such as ``file:/x`` or ``hdfs://host/x``."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", folder))
