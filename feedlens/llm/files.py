"""Files that tasks write and read themselves on shared storage.

Paths are URIs or absolute paths that pyarrow's file systems can open (a
mounted folder, HDFS, S3, GCS). A task writes to a name of its own and returns
it, so that files of failed or repeated attempts are never read.
"""

from __future__ import annotations

import uuid

from pyarrow import fs


def open_new(folder: str, suffix: str):
    """A new file in ``folder`` for this task attempt: its path and a stream to write to."""
    path = f"{folder}/{uuid.uuid4().hex}{suffix}"
    system, local = fs.FileSystem.from_uri(path)
    system.create_dir(local.rpartition("/")[0], recursive=True)
    return path, system.open_output_stream(local)


def open_file(path: str):
    """A file to read from any offset."""
    system, local = fs.FileSystem.from_uri(path)
    return system.open_input_file(local)
