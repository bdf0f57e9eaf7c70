"""Files of concatenated gzip members, written and range-read from inside tasks.

Folders are URIs that pyarrow can open from every executor: a shared mount, HDFS or an object store.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from itertools import pairwise
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs

from closebell.llm.arrays import chunk_by_size

MEMBER_SCHEMA = "file STRING, offset BIGINT, length BIGINT"

_GZIP_WBITS = 31
_COMPRESSION_LEVEL = 4
_BYTES_PER_READ = 1 << 20


class GzipMemberWriter:
    """A file being written. It takes its final name, which its content decides, only when it is complete.

    A task that is lost therefore leaves at most an ``.open`` file, and its retry writes the same names again.
    """

    def __init__(self, folder: str, stem: str, suffix: str) -> None:
        self._folder = folder
        self._stem = stem
        self._suffix = suffix
        self._files, self._path = _resolve_uri(folder)
        self._files.create_dir(self._path)
        self._draft = f"{self._path}/{stem}-{uuid.uuid4().hex}.open"
        self._stream = self._files.open_output_stream(self._draft, buffer_size=1 << 20)
        self._digest = hashlib.sha256()
        self.size = 0

    def add(self, content: bytes) -> tuple[int, int]:
        """Append one member, and return its offset and length."""
        member = zlib.compress(content, _COMPRESSION_LEVEL, _GZIP_WBITS)
        self._stream.write(member)
        self._digest.update(member)
        self.size += len(member)
        return self.size - len(member), len(member)

    def finish(self) -> str:
        """Complete the file, and return its URI."""
        self._stream.close()
        name = f"{self._stem}-{self._digest.hexdigest()[:16]}{self._suffix}"
        self._files.move(self._draft, f"{self._path}/{name}")
        return f"{self._folder}/{name}"


def read_member(file: str, offset: int, length: int) -> bytes:
    """The content of one member. A damaged one raises ``zlib.error``."""
    return zlib.decompress(_read_range(file, offset, length), _GZIP_WBITS)


def read_members(members: pa.RecordBatch) -> Iterator[list[bytes]]:
    """The content of each row's ``MEMBER``, in order, with one range read for each run of adjacent members."""
    offsets = members["offset"].to_numpy()
    lengths = members["length"].to_numpy()
    files = members["file"].dictionary_encode().indices.to_numpy()
    apart = (np.diff(files, prepend=-1) != 0) | (
        offsets != np.roll(offsets + lengths, 1)
    )
    for start, stop in pairwise([*np.flatnonzero(apart).tolist(), len(members)]):
        for run in chunk_by_size(lengths[start:stop], _BYTES_PER_READ):
            places, sizes = offsets[start:stop][run], lengths[start:stop][run]
            data = _read_range(
                members["file"][start].as_py(), int(places[0]), int(sizes.sum())
            )
            yield [
                zlib.decompress(data[at : at + size], _GZIP_WBITS)
                for at, size in zip(places - places[0], sizes, strict=True)
            ]


def _read_range(file: str, offset: int, length: int) -> bytes:
    files, path = _resolve_uri(file)
    with files.open_input_file(path) as source:
        return source.read_at(length, offset)


def _resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Hadoop leaves a URI's path unescaped, and has its own name for the S3 scheme."""
    scheme, rest = uri.split(":", 1)
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )
