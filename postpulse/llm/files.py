"""Files in shared storage, read and written from tasks in byte ranges."""

from __future__ import annotations

from pyarrow import fs


def storage(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path inside it."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path[5:].lstrip("/")
    if "://" in path:
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), path


class RangeReader:
    """Byte ranges of many files; the last file stays open."""

    def __init__(self):
        self.name, self.file = None, None

    def read(self, name: str, offset: int, length: int) -> bytes:
        if name != self.name:
            where, path = storage(name)
            self.name, self.file = name, where.open_input_file(path)
        self.file.seek(offset)
        return self.file.read(length)
