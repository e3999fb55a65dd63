"""Streaming to and from files inside tasks, on any shared file system that PyArrow can reach."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem

_BUFFER_BYTES = 1 << 20


@contextmanager
def creating(folder_uri: str, name: str) -> Iterator[pa.NativeFile]:
    """Write a file under a hidden name of its own, and rename it once it is complete.

    An attempt that is lost leaves nothing that readers see, and a repeated one puts the same file in its place.
    """
    system, folder = FileSystem.from_uri(folder_uri)
    attempt = f"{folder}/_attempt-{uuid.uuid4().hex}"
    with system.open_output_stream(
        attempt, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        yield stream
    system.move(attempt, f"{folder}/{name}")


def open_input_file(uri: str) -> pa.NativeFile:
    """Open a file, given by its URI or absolute path, for reading at any position."""
    system, path = FileSystem.from_uri(uri)
    return system.open_input_file(path)
