"""Folder operations on any Hadoop-compatible file system configured for Spark."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """File system operations that Spark's readers and writers do not provide."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._at("").getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def location(self) -> str:
        """The fully qualified path, which resolves to the same location in any session."""
        return self._files.makeQualified(self._at("")).toString()

    def has(self, name: str) -> bool:
        return self._files.exists(self._at(name))

    def has_file(self, name: str) -> bool:
        return self.has(name) and self._files.getFileStatus(self._at(name)).isFile()

    def names(self, pattern: str) -> list[str]:
        """Return the base names of all paths that match a glob pattern, in sorted order."""
        matches = self._files.globStatus(self._at(pattern)) or []
        return [status.getPath().getName() for status in matches]

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._at(name))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        stream = self._files.create(self._at(name))
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or subfolder. The destination must not exist."""
        target = self._at(new_name)
        if self._files.exists(target) or not self._files.rename(self._at(name), target):
            raise OSError(f"cannot move {name} to {new_name} in {self.path}")

    def new_temporary(self, prefix: str) -> str:
        """Create a temporary subfolder that is deleted when this Spark application exits."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._files.mkdirs(self._at(name))
        self._files.deleteOnExit(self._at(name))
        return f"{self.path}/{name}"

    def delete_temporary(self) -> None:
        """Delete the folder now, but only if this application created it with `new_temporary`."""
        if self._files.cancelDeleteOnExit(self._at("")):
            self._files.delete(self._at(""), True)

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")
