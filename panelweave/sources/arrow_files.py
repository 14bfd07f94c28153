"""Shared file system access for Python tasks, which cannot use Hadoop's classes."""

from __future__ import annotations

from urllib.parse import quote

from pyarrow import fs

_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def resolve(qualified_path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified path to an Arrow file system and a path within it."""
    scheme, _, location = qualified_path.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + location.lstrip("/")
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(location, safe='/:@')}"
    )
