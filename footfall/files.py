"""File utilities for any file system that Spark can read (HDFS, object stores, local)."""

import json
import uuid
from collections import deque
from collections.abc import Iterator

from pyspark.sql import SparkSession

# An old version stays readable until its writer has written this many newer versions.
MAX_RETAINED_VERSIONS = 8


class HadoopDirectory:
    """A directory accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._path_class(self.path)
        self._fs = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def _child(self, name: str):
        return self._path_class(self._root, name)

    def create(self) -> None:
        self._fs.mkdirs(self._root)

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def is_file(self) -> bool:
        return self._fs.isFile(self._root)

    def names(self) -> Iterator[str]:
        """Yield non-hidden names in descending order, fetched lazily from the JVM; empty if the directory is missing."""
        for status in reversed(self._fs.globStatus(self._child("[!._]*"))):
            yield status.getPath().getName()

    def read_text(self, name: str) -> str:
        return self.read_bytes(name).decode()

    def read_bytes(self, name: str) -> bytes:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        self.publish_bytes(name, text.encode())

    def publish_bytes(self, name: str, content: bytes) -> None:
        """Create a file atomically. An existing file is never overwritten."""
        temp_path = self._child(f"_draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists(name) or not self._fs.rename(temp_path, self._child(name)):
            raise FileExistsError(f"{self.path}/{name}")

    def remove(self, name: str) -> None:
        self._fs.delete(self._child(name), True)


class StateFile:
    """A small single-writer JSON document. Versions are numbered files in a directory; the highest is current."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = HadoopDirectory(spark, path)
        self._written_here: deque[str] = deque()

    def read(self) -> dict:
        latest = next(self._folder.names(), None)
        return json.loads(self._folder.read_text(latest)) if latest else {}

    def write(self, content: dict) -> None:
        name = f"{int(next(self._folder.names(), '0').partition('.')[0]) + 1:012}.json"
        self._folder.publish_text(name, json.dumps(content))
        self._written_here.append(name)
        if len(self._written_here) > MAX_RETAINED_VERSIONS:
            self._folder.remove(self._written_here.popleft())
