"""Multi-member gzip files that tasks write to shared storage and read back by byte range.

``folder`` must be a URI that PyArrow can open on every executor, such as ``hdfs://``, ``s3a://``
or a mounted ``file://``.
"""

from __future__ import annotations

import uuid
import zlib
from contextlib import ExitStack
from urllib.parse import quote

from pyarrow import fs

_GZIP_WBITS = 31


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(
        quote(folder.replace("s3a://", "s3://", 1), safe=":/@")
    )


class GzipMemberWriter(ExitStack):
    """Appends gzip members to new files, rolling over at about ``max_bytes``.

    File names are unique, so a retried task never modifies another attempt's file. Only files
    referenced by a committed index are ever read.
    """

    def __init__(
        self, folder: str, suffix: str, max_bytes: int = 1 << 30, level: int = 4
    ) -> None:
        super().__init__()
        self._system, self._folder = _resolve_filesystem(folder)
        self._suffix = suffix
        self._max_bytes = max_bytes
        self._level = level
        self._name = ""
        self._stream = None
        self._size = max_bytes

    def append(self, content: bytes) -> tuple[str, int, int]:
        """Write one member, and return its file name, offset and length."""
        if self._size >= self._max_bytes:
            self.close()
            self._name, self._size = f"{uuid.uuid4().hex}{self._suffix}", 0
            path = f"{self._folder}/{self._name}"
            stream = self._system.open_output_stream(
                path, compression=None, buffer_size=1 << 20
            )
            self._stream = self.enter_context(stream)
        length = self._stream.write(zlib.compress(content, self._level, _GZIP_WBITS))
        self._size += length
        return self._name, self._size - length, length


class GzipMemberReader(ExitStack):
    """Reads individual gzip members, keeping the most recently used file open."""

    def __init__(self, folder: str) -> None:
        super().__init__()
        self._system, self._folder = _resolve_filesystem(folder)
        self._name, self._file = "", None

    def read(self, file_name: str, offset: int, length: int) -> bytes:
        """Read and decompress the member at a byte range. A corrupt member fails its checksum."""
        if file_name != self._name:
            self.close()
            self._file = self.enter_context(
                self._system.open_input_file(f"{self._folder}/{file_name}")
            )
            self._name = file_name
        return zlib.decompress(self._file.read_at(length, offset), _GZIP_WBITS)
