"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on local disk, HDFS or an object store. Names passed to its methods are relative paths."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._new_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._new_path(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = self._fs.makeQualified(hadoop_path).toString()

    def _child(self, name: str):
        return self._new_path(f"{self.path}/{name}")

    def has(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def size(self) -> int:
        """Return the total size in bytes of all files under the directory."""
        return self._fs.getContentSummary(self._new_path(self.path)).getLength()

    def subfolders(self, name: str) -> list[str]:
        statuses = self._fs.listStatus(self._child(name))
        return sorted(
            status.getPath().getName() for status in statuses if status.isDirectory()
        )

    def make_folder(self, name: str) -> None:
        self._fs.mkdirs(self._child(name))

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or directory, failing if the destination already exists."""
        if self.has(new_name):
            raise FileExistsError(f"{self.path}/{new_name}")
        if not self._fs.rename(self._child(name), self._child(new_name)):
            raise OSError(f"Could not move {name} to {new_name} in {self.path}")

    def create_text(self, name: str, text: str) -> None:
        """Create a new file atomically by writing a temporary file and renaming it."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._fs.create(self._child(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)
