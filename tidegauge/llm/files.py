"""File access from executor tasks, where the Hadoop FileSystem API is unavailable."""

from __future__ import annotations

import os
import re
import uuid

from pyarrow import fs

# Maps Hadoop URI schemes to their Arrow equivalents.
_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a path or URI to an Arrow file system and a path within it. Paths without a scheme are local."""
    scheme, location = re.fullmatch(
        r"(?:([a-z][a-z0-9+.-]*):(?=/))?(.*)", str(path), re.DOTALL
    ).groups()
    if scheme in (None, "file"):
        return fs.LocalFileSystem(), os.path.abspath(
            location.removeprefix("//") if scheme else location
        )
    return fs.FileSystem.from_uri(f"{_SCHEMES.get(scheme, scheme)}:{location}")


def unique_file_name(partition_id: int, file_index: int, suffix: str) -> str:
    """Generate a file name that sorts by partition id and file index and is unique across task attempts."""
    return f"part-{partition_id:06}-{file_index:04}-{uuid.uuid4().hex}{suffix}"
