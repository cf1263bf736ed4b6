"""Atomic writes and byte-range reads for task files in a folder shared by all executors."""

from __future__ import annotations

import hashlib
import uuid
from functools import lru_cache
from urllib.parse import quote

from pyarrow import fs

MAX_OPEN_FILES = 32
WRITE_BUFFER_BYTES = 2**20


class SharedFolder:
    """A folder at a fully qualified Hadoop path that Arrow supports: file, hdfs, s3 or gs."""

    def __init__(self, path: str) -> None:
        uri = quote(path.replace("s3a://", "s3://", 1), safe=":/@")
        self._files, self._root = fs.FileSystem.from_uri(uri)
        self._opened = lru_cache(MAX_OPEN_FILES)(self._files.open_input_file)

    def read(self, name: str, offset: int, length: int) -> bytes:
        """Read a byte range from a file."""
        return self._opened(f"{self._root}/{name}").read_at(length, offset)

    def create(self, subfolder: str, suffix: str) -> AtomicFileWriter:
        """Open a writer for a new file in ``subfolder``."""
        return AtomicFileWriter(self._files, self._root, subfolder, suffix)


class AtomicFileWriter:
    """Writes to a temporary file and renames it to a content-addressed name on completion.

    A failed task therefore never leaves a partial file under a final name, and a task that runs
    twice cannot change a file that is already referenced.
    """

    def __init__(
        self, filesystem: fs.FileSystem, root: str, subfolder: str, suffix: str
    ) -> None:
        self._files = filesystem
        self._root = root
        self._subfolder = subfolder
        self._suffix = suffix
        self._draft = f"{root}/{subfolder}/.{uuid.uuid4().hex}.open"
        self._content, self.size = hashlib.sha256(), 0
        filesystem.create_dir(f"{root}/{subfolder}")
        self._stream = filesystem.open_output_stream(
            self._draft, None, WRITE_BUFFER_BYTES
        )

    def append(self, data: bytes) -> tuple[int, int]:
        """Append bytes and return their offset and length."""
        self._stream.write(data)
        self._content.update(data)
        self.size += len(data)
        return self.size - len(data), len(data)

    def finish(self) -> str:
        """Close and commit the file, returning its path relative to the shared folder."""
        self._stream.close()
        name = f"{self._subfolder}/{self._content.hexdigest()[:32]}{self._suffix}"
        self._files.move(self._draft, f"{self._root}/{name}")
        return name
