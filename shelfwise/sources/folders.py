"""File utilities for any Hadoop-compatible file system that Spark can access."""

import re
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on one of the session's Hadoop file systems."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._to_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._file_system = self._at().getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def uri(self) -> str:
        """Return the folder's fully qualified URI, which resolves the same way on every node."""
        return self._file_system.makeQualified(self._at()).toString()

    def has(self, name: str) -> bool:
        """Return whether a file or subfolder exists."""
        return self._file_system.exists(self._at(name))

    def names(self, subfolder: str = "") -> list[str]:
        """Return the sorted entry names in this folder or a subfolder, or an empty list if it does not exist."""
        entries = (
            self._file_system.listStatus(self._at(subfolder))
            if self.has(subfolder)
            else []
        )
        return sorted(entry.getPath().getName() for entry in entries)

    def find(self, name_pattern: str) -> list[str]:
        """Recursively find the paths of files and folders whose base name matches a glob pattern."""
        paths = []
        parent_glob = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.path)
        while self._file_system.globStatus(self._to_path(f"{parent_glob}/*")):
            matches = (
                self._file_system.globStatus(
                    self._to_path(f"{parent_glob}/{name_pattern}")
                )
                or []
            )
            paths += [entry.getPath().toString() for entry in matches]
            parent_glob += "/*"
        return paths

    def size(self) -> int:
        """Return the total size in bytes of all files under this folder."""
        return self._file_system.getContentSummary(self._at()).getLength()

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        stream = self._file_system.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a new file atomically by writing to a temporary path and renaming it."""
        temp_path = self._at(f"{name}.{uuid4().hex}.tmp")
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.has(name) or not self._file_system.rename(temp_path, self._at(name)):
            raise FileExistsError(f"{self.path}/{name}")

    def _at(self, name: str = ""):
        return self._to_path(f"{self.path}/{name}")


class ScratchFolder(Folder):
    """A uniquely named temporary folder under ``parent``. These are the only folders this library deletes."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        super().__init__(spark, f"{parent.rstrip('/')}/{label}-{uuid4().hex}")

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._file_system.delete(self._at(), True)

    def remove_on_exit(self) -> None:
        """Create the folder and register it for deletion when the application exits."""
        self._file_system.mkdirs(self._at())
        self._file_system.deleteOnExit(self._at())
