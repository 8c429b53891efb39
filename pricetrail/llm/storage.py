"""Files in the shared folder that Spark's own writers have no format for."""

from __future__ import annotations

import tempfile
from contextlib import contextmanager

import numpy as np
import pyarrow.fs as pafs
from pyspark import TaskContext


def filesystem(path: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a path or URI, as executors and the driver reach it, and the path there."""
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return pafs.FileSystem.from_uri(path)


@contextmanager
def new_file(path: str):
    """A stream for writing; the file appears whole at the end, so a repeated task does no harm."""
    files, name = filesystem(path)
    context = TaskContext.get()
    partial = f"{name}.{context.taskAttemptId() if context else 'driver'}.partial"
    files.create_dir(name.rpartition("/")[0], recursive=True)
    with files.open_output_stream(partial, compression=None) as stream:
        yield stream
    files.move(partial, name)


def save(path: str, values: np.ndarray) -> None:
    with new_file(path) as stream:
        stream.write(np.ascontiguousarray(values).tobytes())


def mapped(path: str, kind: str) -> np.ndarray:
    """Map an array that ``save`` wrote into memory; from a remote store by way of a nameless local copy."""
    files, name = filesystem(path)
    if not files.get_file_info(name).size:
        return np.zeros(0, kind)
    if isinstance(files, pafs.LocalFileSystem):
        return np.memmap(name, kind, "r")
    with tempfile.TemporaryFile() as local, files.open_input_stream(name) as remote:
        while part := remote.read(1 << 24):
            local.write(part)
        local.flush()
        return np.memmap(local, kind, "r")
