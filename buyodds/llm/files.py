"""Files in shared storage, as tasks read and write them. Paths carry a scheme; see ``storage.qualified``."""

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs

_BUFFER_BYTES = 1 << 20


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith(("file:", "/")):
        return fs.LocalFileSystem(), re.sub(r"\Afile:(//)?", "", path)
    return fs.FileSystem.from_uri(quote(path, safe=":/@"))


def open_file(path: str) -> pa.NativeFile:
    """Open a file for reading at any offset."""
    file_system, location = _resolve_filesystem(path)
    return file_system.open_input_file(location)


@contextmanager
def create_file(path: str) -> Iterator[pa.NativeFile]:
    """Write a file under a hidden name and rename it when it is whole, so that a lost task leaves no half file."""
    file_system, location = _resolve_filesystem(path)
    folder, name = posixpath.split(location)
    unfinished = f"{folder}/.{name}.{uuid.uuid4().hex}"
    file_system.create_dir(folder)
    with file_system.open_output_stream(
        unfinished, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        yield stream
    file_system.move(unfinished, location)
