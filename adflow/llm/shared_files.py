"""Binary files in the folder that all executors share.

Spark names that folder as a Hadoop path (``file:/work/x``, ``hdfs://...``, ``s3://...``). Tasks
write a file under a name of their own and then move it to its final name, so a task that runs
twice leaves one whole file.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import fs


def locate(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a Hadoop path and the path inside it."""
    path = re.sub(r"^file:/+", "/", path)
    if path.startswith("/"):
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(path)


@contextmanager
def writing(path: str) -> Iterator:
    """An output stream whose file appears at ``path`` once it is complete."""
    where, name = locate(path)
    folder, _, base = name.rpartition("/")
    where.create_dir(folder, recursive=True)
    own = f"{folder}/.{base}.{uuid.uuid4().hex}"
    with where.open_output_stream(own, compression=None) as out:
        yield out
    where.move(own, name)


@contextmanager
def reading(path: str) -> Iterator:
    """A file opened for random access."""
    where, name = locate(path)
    with where.open_input_file(name) as source:
        yield source
