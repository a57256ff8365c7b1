"""Small-file I/O and folder listings on any file system that Spark can access."""

import threading
import uuid

from pyspark.sql import SparkSession

# Rename overwrites its target on a local file system, so serialize it across this process's threads.
_PUBLISH_LOCK = threading.Lock()


class Folder:
    """A folder on a Hadoop-compatible file system. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def address(self) -> str:
        """Return the folder's fully qualified URI, for use with other file system clients."""
        return self._system.makeQualified(self._at("")).toUri().toString()

    def is_on_local_disk(self) -> bool:
        return self._system.getUri().getScheme() == "file"

    def has(self, name: str) -> bool:
        return self._system.exists(self._at(name))

    def names(self, name: str = "") -> list[str]:
        """Return the sorted entry names of this folder or a subfolder."""
        return sorted(
            status.getPath().getName()
            for status in self._system.listStatus(self._at(name))
        )

    def read(self, name: str) -> str:
        stream = self._system.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, text: str) -> bool:
        """Atomically create a file if it does not exist. Return whether it was created."""
        temp_path = self._at(f"_draft-{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        with _PUBLISH_LOCK:
            if not self.has(name) and self._system.rename(temp_path, self._at(name)):
                return True
        self._system.delete(temp_path, False)
        if not self.has(name):
            raise OSError(f"could not create {self.path}/{name}")
        return False

    def make(self, name: str = "") -> None:
        """Create this folder, or a subfolder, if it is missing."""
        self._system.mkdirs(self._at(name))

    def move(self, name: str, target: "Folder") -> None:
        """Move an entry into an existing folder on the same file system."""
        if not self._system.rename(self._at(name), target._at(name)):
            raise OSError(f"could not move {self.path}/{name} to {target.path}")

    def remove(self, name: str = "") -> None:
        """Recursively delete this folder or one of its entries. Use only on paths the caller created in this run."""
        self._system.delete(self._at(name), True)

    def make_temporary(self, prefix: str) -> str:
        """Create a new subfolder that is deleted when the application exits, and return its path."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self.make(name)
        self._system.deleteOnExit(self._at(name))
        return f"{self.path}/{name}"
