"""File operations that Spark's reader and writer do not provide, for any Hadoop file system."""

from __future__ import annotations

from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A folder on local disk, HDFS or an object store. Files can be added but not deleted."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        root = self._path(str(path))
        self._fs = root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.uri: str = self._fs.makeQualified(root).toString()

    def names(self, subfolder: str = "") -> list[str]:
        """List the sorted entry names in this folder or a subfolder; empty if it does not exist."""
        path = self._inside(subfolder)
        if not self._fs.exists(path):
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(path)
        )

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._inside(name))

    def read_text(self, name: str) -> str:
        with closing(self._fs.open(self._inside(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, name: str, text: str) -> None:
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Create a file, failing if it already exists."""
        with closing(self._fs.create(self._inside(name), False)) as stream:
            stream.write(content)

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or folder so it appears fully written. Fails if the destination exists."""
        destination = self._inside(new_name)
        self._fs.mkdirs(destination.getParent())
        if self._fs.exists(destination) or not self._fs.rename(
            self._inside(name), destination
        ):
            error_cls = FileExistsError if self._fs.exists(destination) else OSError
            raise error_cls(f"Cannot move {name} to {new_name} in {self.uri}.")

    def _inside(self, name: str):
        return self._path(f"{self.uri}/{name}")
