"""A minimal wrapper around the Hadoop FileSystem API, used by the store and the streams."""

import re
import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class Location:
    """A file or directory on any Hadoop-compatible file system: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = path.rstrip("/")

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether the path exists."""
        file_system, path = self._resolve()
        return file_system.exists(path)

    def names(self) -> list[str]:
        """Return the sorted names of the directory's entries, or an empty list if it doesn't exist."""
        file_system, path = self._resolve()
        if not file_system.exists(path):
            return []
        # Fetch the listing from the JVM as a single "{path,path}" string to avoid several Py4J calls per entry.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(
            file_system.listStatus(path)
        )
        listing = self._java("org.apache.commons.lang3.ArrayUtils").toString(paths)
        return sorted(
            re.findall(rf"/{re.escape(path.getName())}/([^/,]+)(?:,|}}$)", listing)
        )

    def read_text(self) -> str:
        """Read a small file into a string."""
        file_system, path = self._resolve()
        with closing(file_system.open(path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create(self, text: str) -> bool:
        """Create a small file atomically. If it already exists, leave it unchanged and return False."""
        if self.exists():
            return False
        temp_file = Location(
            self._spark, f"{self.path.rpartition('/')[0]}/.{uuid.uuid4().hex}"
        )
        file_system, path = temp_file._resolve()
        with closing(file_system.create(path, False)) as stream:
            stream.write(text.encode())
        return temp_file.move_to(self)

    def move_to(self, target: "Location") -> bool:
        """Rename this file to ``target`` unless the target exists; return whether the rename succeeded."""
        file_system, path = self._resolve()
        return not target.exists() and file_system.rename(path, target._resolve()[1])

    def set_changed(self, epoch_millis: int) -> None:
        """Set the file's modification time, if the file system supports it."""
        file_system, path = self._resolve()
        file_system.setTimes(path, epoch_millis, -1)

    def _resolve(self):
        path = self._java("org.apache.hadoop.fs.Path")(self.path)
        return (
            path.getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration()),
            path,
        )

    def _java(self, class_name: str):
        return getattr(self._spark.sparkContext._jvm, class_name)
