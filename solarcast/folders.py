"""Basic file operations for any file system that Spark can write to."""

from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopDirectory:
    """A directory accessed through the Hadoop FileSystem API. Names are relative to this directory."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._resolve("").getFileSystem(spark._jsc.hadoopConfiguration())

    def _resolve(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def exists(self, name: str = "") -> bool:
        """Return whether the file or directory exists."""
        return self._fs.exists(self._resolve(name))

    def names(self, name: str = "") -> list[str]:
        """Return the sorted entry names in a subdirectory, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._resolve(name))
        )

    def create(self, name: str) -> None:
        """Create a subdirectory if it does not already exist."""
        self._fs.mkdirs(self._resolve(name))

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        stream = self._fs.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        stream = self._fs.create(self._resolve(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move(self, name: str, new_name: str) -> None:
        """Move a file or directory, failing if the target already exists."""
        target = self._resolve(new_name)
        if self._fs.exists(target):
            raise FileExistsError(f"{self.path}/{new_name} already exists")
        if not self._fs.exists(target.getParent()):
            self._fs.mkdirs(target.getParent())
        if not self._fs.rename(self._resolve(name), target):
            raise OSError(f"cannot move {name} to {new_name} in {self.path}")


class TempDirectory(HadoopDirectory):
    """A randomly named temporary directory. The library never deletes any other kind of directory."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent.rstrip('/')}/solarcast-{uuid4().hex}")
        self._fs.mkdirs(self._resolve(""))
        self._fs.deleteOnExit(self._resolve(""))

    def remove(self) -> None:
        """Delete the directory immediately instead of on application exit."""
        self._fs.cancelDeleteOnExit(self._resolve(""))
        self._fs.delete(self._resolve(""), True)
