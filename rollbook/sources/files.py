"""File system operations that Spark's readers and writers don't provide."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class SharedPath:
    """A path on any Hadoop-compatible file system, accessed with the session's credentials."""

    spark: SparkSession
    location: str

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self.location.rstrip('/')}/{name}")

    def __str__(self) -> str:
        return self.location

    def uri(self) -> str:
        """Return the fully qualified, percent-encoded URI, for libraries other than Spark."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toUri().toASCIIString()

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it doesn't exist."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return []
        return sorted(status.getPath().getName() for status in fs.listStatus(path))

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        fs, path = self._resolve()
        return fs.exists(path)

    def is_file(self) -> bool:
        """Return whether this path is a file rather than a folder."""
        fs, path = self._resolve()
        return fs.getFileStatus(path).isFile()

    def size(self) -> int:
        """Return the total size in bytes of all files under this path."""
        fs, path = self._resolve()
        return fs.getContentSummary(path).getLength()

    def listing(self) -> DataFrame:
        """List each data file's ``path``, ``length`` and ``modified`` time without reading it."""
        files = self.spark.read.load(
            self.location, "binaryFile", recursiveFileLookup=True
        )
        return files.select(
            "path", "length", F.unix_millis("modificationTime").alias("modified")
        )

    def stamp(self) -> str:
        """Return a path fingerprint that changes when files are added, removed or replaced."""
        fs, path = self._resolve()
        status = fs.getFileStatus(path)
        if status.isFile():
            return f"{self} {status.getLen()} {status.getModificationTime()}"
        file_count, digest = (
            self.listing().agg(F.count("*"), F.bit_xor(F.xxhash64("*"))).first()
        )
        return f"{self} {file_count} {digest}"

    def read_text(self) -> str:
        """Read the contents of a small text file."""
        fs, path = self._resolve()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a small text file."""
        self.create_bytes(text.encode())

    def create_bytes(self, content: bytes) -> None:
        """Atomically create a small binary file."""
        fs, path = self._resolve()
        temp_path = path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if fs.exists(path) or not fs.rename(temp_path, path):
            raise FileExistsError(f"another writer has created {self}")

    def remove(self) -> None:
        """Recursively delete this folder. Use only on scratch folders the running job created."""
        fs, path = self._resolve()
        fs.delete(path, True)

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.location)
        hadoop_conf = self.spark._jsparkSession.sessionState().newHadoopConf()
        return path.getFileSystem(hadoop_conf), path
