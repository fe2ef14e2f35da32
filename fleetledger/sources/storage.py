"""Helpers for small files and folders on any Hadoop-compatible file system."""

from uuid import uuid4

from pyspark.sql import SparkSession


def join(folder: str, *names: str) -> str:
    return "/".join([str(folder).rstrip("/"), *names])


class Folder:
    """A folder accessed through the session's Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        fs_path = self._to_path(str(path))
        self._files = fs_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path: str = self._files.makeQualified(fs_path).toString()

    def _child(self, name: str):
        return self._to_path(join(self.path, name))

    def has(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def names(self, subfolder: str) -> list[str]:
        """Return the sorted entry names of a subfolder, or an empty list if it does not exist."""
        if not self.has(subfolder):
            return []
        entries = self._files.listStatus(self._child(subfolder))
        return sorted(entry.getPath().getName() for entry in entries)

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a new file, failing if it already exists."""
        stream = self._files.create(self._child(name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def publish_text(self, name: str, text: str, temp_name: str) -> None:
        """Create a file atomically by writing to ``temp_name`` and renaming it."""
        self.write_bytes(temp_name, text.encode())
        self.move(temp_name, name)

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or folder, failing if the target already exists."""
        target = self._child(new_name)
        self._files.mkdirs(target.getParent())
        if self.has(new_name) or not self._files.rename(self._child(name), target):
            raise FileExistsError(
                f"{join(self.path, new_name)} was written by another job"
            )


class ScratchFolder(Folder):
    """A temporary folder under ``parent``, deleted on application exit or by ``discard``."""

    def __init__(self, spark: SparkSession, parent: str):
        self.name = f"fleetledger-scratch-{uuid4().hex}"
        super().__init__(spark, join(parent, self.name))
        self._own = self._to_path(self.path)
        self._files.mkdirs(self._own)
        self._files.deleteOnExit(self._own)

    def discard(self) -> None:
        self._files.cancelDeleteOnExit(self._own)
        self._files.delete(self._own, True)
