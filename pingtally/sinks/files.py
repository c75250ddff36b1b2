"""Minimal file system operations for tables, on any storage the session can write to."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession


class Folder:
    """A folder on any Hadoop-compatible file system. File names are relative to this folder."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        location = self._hadoop_path(str(path))
        self._fs = location.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path = self._fs.makeQualified(location).toString()

    def join(self, name: str) -> str:
        return f"{self.path}/{name}"

    def exists(self) -> bool:
        return self.has(".")

    def has(self, name: str) -> bool:
        return self._fs.exists(self._at(name))

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        depth = pattern.count("/") + 1
        matches = self._fs.globStatus(self._at(pattern)) or []
        paths = (matches[index].getPath().toString() for index in range(len(matches)))
        return sorted("/".join(path.split("/")[-depth:]) for path in paths)

    def touch(self, *names: str) -> None:
        """Create empty files concurrently, since each call blocks on storage I/O."""
        with ThreadPoolExecutor(8) as pool:
            list(pool.map(lambda name: self._fs.create(self._at(name)).close(), names))

    def write_text(self, name: str, text: str) -> None:
        """Write a new file atomically by renaming a temporary file."""
        temp_path = self._at(f"{name}.draft")
        stream = self._fs.create(temp_path)
        try:
            stream.write(bytearray(text, "utf-8"))
        finally:
            stream.close()
        if not self._fs.rename(temp_path, self._at(name)):
            raise OSError(f"could not write {self.join(name)}")

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def make(self, name: str) -> OwnedFolder:
        """Create a subfolder, which must not already exist."""
        path = self._at(name)
        if self._fs.exists(path) or not self._fs.mkdirs(path):
            raise FileExistsError(self.join(name))
        return OwnedFolder(self._fs, path, self.join(name))

    def _at(self, name: str):
        return self._hadoop_path(self.join(name))


class OwnedFolder:
    """A folder that this run created with ``Folder.make``. Only these folders may be deleted."""

    def __init__(self, fs, hadoop_path, path: str):
        self._fs = fs
        self._hadoop_path = hadoop_path
        self.path = path

    def remove(self) -> None:
        self._fs.delete(self._hadoop_path, True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._hadoop_path)
