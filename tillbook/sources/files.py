"""Directory listing and small text file I/O on any file system that Spark supports."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop file system: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._new_path(path)
        self._file_system = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def has(self, name: str) -> bool:
        """Return whether the named file or subdirectory exists in this directory."""
        return self._file_system.exists(self._new_path(self._root, name))

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory doesn't exist."""
        if not self._file_system.exists(self._root):
            return []
        names = (
            status.getPath().getName()
            for status in self._file_system.listStatus(self._root)
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def read_text(self, name: str) -> str:
        """Read a small text file into a string."""
        stream = self._file_system.open(self._new_path(self._root, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. Raise `FileExistsError` if it already exists."""
        temp_path = self._new_path(self._root, f"_{uuid4().hex}")
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.has(name) or not self._file_system.rename(
            temp_path, self._new_path(self._root, name)
        ):
            raise FileExistsError(f"{self.path}/{name}")

    def temporary_folder(self) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        name = f"trial-{uuid4().hex}"
        temp_dir = self._new_path(self._root, name)
        self._file_system.mkdirs(temp_dir)
        self._file_system.deleteOnExit(temp_dir)
        return f"{self.path}/{name}"
