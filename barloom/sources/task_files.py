"""Write files with custom names from inside tasks, which Spark's built-in writers do not support.

Tasks access the files through PyArrow, so they must be on a file system that it supports and all executors share.
"""

from __future__ import annotations

import re
import sys
import uuid
from collections.abc import Iterable
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

# Serialize this module with the tasks, so executors need PyArrow installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class TaskFolder:
    """A directory that tasks can access, identified by a Spark/Hadoop path or URI."""

    def __init__(self, uri: str) -> None:
        if uri.startswith("file:") or "://" not in uri:
            self._system = fs.LocalFileSystem()
            self._path = re.sub("^file:(//)?", "", uri)
        else:
            self._system, self._path = fs.FileSystem.from_uri(
                quote(re.sub("^s3[an]:", "s3:", uri), safe=":/@")
            )

    def open(self, name: str) -> pa.NativeFile:
        """Open a file for random-access reads."""
        return self._system.open_input_file(f"{self._path}/{name}")

    def write(self, name: str, chunks: Iterable[bytes]) -> None:
        """Write a file atomically, so task retries never expose partial output."""
        path = f"{self._path}/{name}"
        parent = path.rpartition("/")[0]
        temp_path = f"{parent}/.{uuid.uuid4().hex}"
        self._system.create_dir(parent)
        with self._system.open_output_stream(
            temp_path, compression=None, buffer_size=2**16
        ) as file:
            for chunk in chunks:
                file.write(chunk)
        self._system.move(temp_path, path)
