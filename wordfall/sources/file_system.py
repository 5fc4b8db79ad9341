"""File system access: through Spark's JVM on the driver, or through pyarrow inside tasks."""

import re
import uuid

from pyspark.sql import SparkSession


class Folder:
    """Hadoop FileSystem wrapper for managing small files and subfolders under a root folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder.rstrip("/")
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._new_path(folder).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __contains__(self, name: str) -> bool:
        return self._fs.exists(self._path(name))

    def uri(self) -> str:
        """Return the folder's fully qualified URI, for `pyarrow.fs.FileSystem.from_uri`."""
        qualified = (
            self._fs.makeQualified(self._new_path(self._folder)).toUri().toASCIIString()
        )
        return re.sub(r"^s3[an]:", "s3:", qualified)

    def names(self, subfolder: str) -> list[str]:
        """Return the entry names in a subfolder, or an empty list if it does not exist."""
        if subfolder not in self:
            return []
        return [
            entry.getPath().getName()
            for entry in self._fs.listStatus(self._path(subfolder))
        ]

    def read(self, name: str) -> str:
        """Read a small file as UTF-8 text."""
        stream = self._fs.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add(self, name: str, text: str) -> None:
        """Create a file atomically by writing a temporary file and renaming it."""
        temp_name = f"{name}.{uuid.uuid4().hex}.pending"
        stream = self._fs.create(self._path(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or subfolder. The destination must not already exist."""
        self._fs.mkdirs(self._path(new_name).getParent())
        if not self._fs.rename(self._path(name), self._path(new_name)):
            raise OSError(f"Could not create {self._folder}/{new_name}")

    def remove(self, name: str) -> None:
        """Recursively delete a file or subfolder. Callers must only pass paths they wrote."""
        self._fs.delete(self._path(name), True)

    def _path(self, name: str):
        return self._new_path(f"{self._folder}/{name}")
