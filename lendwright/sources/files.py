"""Small-file and folder operations on any file system available through the session's Hadoop configuration."""

import uuid

from pyspark.sql import SparkSession


class SharedPath:
    """A local, HDFS or object store path, resolved the same way Spark resolves it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = path

    def uri(self) -> str:
        """Return the fully qualified URI, including the file system scheme."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_empty(self) -> bool:
        """Return whether there are no files at or under this path."""
        return (
            not self.exists()
            or self._system.getContentSummary(self._path).getFileCount() == 0
        )

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        entries = self._system.listStatus(self._path) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def only_part(self) -> "SharedPath":
        """Return the single part file that Spark wrote to this folder."""
        (name,) = (name for name in self.names() if name.startswith("part-"))
        return SharedPath(self._spark, f"{self.path}/{name}")

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def move_to(self, path: str) -> None:
        """Move this file or folder to ``path``, which must not already exist."""
        target = SharedPath(self._spark, path)
        if target.exists():
            raise FileExistsError(path)
        self._system.mkdirs(target._path.getParent())
        if not self._system.rename(self._path, target._path):
            raise OSError(f"Could not move {self.path} to {path}.")

    def copy_to(self, path: str) -> None:
        """Copy this file or folder to ``path``, which must not already exist."""
        target = SharedPath(self._spark, path)
        if target.exists():
            raise FileExistsError(path)
        copy = self._spark._jvm.org.apache.hadoop.fs.FileUtil.copy
        if not copy(
            self._system,
            self._path,
            target._system,
            target._path,
            False,
            self._system.getConf(),
        ):
            raise OSError(f"Could not copy {self.path} to {path}.")

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        self.create_bytes(text.encode())

    def create_bytes(self, content: bytes) -> None:
        """Create this file by writing a temporary file and renaming it, so readers never see a partial write."""
        temp_file = SharedPath(self._spark, f"{self.path}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_file._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_file.move_to(self.path)


class RunScopedFolder(SharedPath):
    """A newly created, uniquely named folder that contains only data written by the current run."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self.make_folder()

    def remove(self) -> None:
        self._system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._system.deleteOnExit(self._path)
