"""Opening files by path from Python tasks, on local disks, HDFS or object stores."""

from __future__ import annotations

import posixpath

from pyarrow import fs

_ALIASES = {"s3a": "s3", "s3n": "s3"}  # names Spark uses for the same store


def open_path(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path as Spark writes it, and the path on that file system; names may hold any character."""
    scheme, separator, rest = path.partition("://")
    if not separator or scheme == "file":
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    authority, _, inner = rest.partition("/")
    filesystem, root = fs.FileSystem.from_uri(f"{_ALIASES.get(scheme, scheme)}://{authority}/")
    return filesystem, posixpath.join(root, inner)
