"""Hadoop file system operations that Spark's readers and writers do not provide."""

from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopFolder:
    """A folder whose file system is resolved from its path and the session's Hadoop config."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._to_hadoop = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._location = self._to_hadoop(self.path)
        self._fs = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves identically in every application."""
        return self._fs.makeQualified(self._location).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._location)

    def has(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def create(self) -> None:
        self._fs.mkdirs(self._location)

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list for a missing folder."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._location)
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def total_bytes(self) -> int:
        return self._fs.getContentSummary(self._location).getLength()

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a text file atomically. Fails if the file already exists."""
        temp_name = f".{uuid4().hex}"
        stream = self._fs.create(self._child(temp_name), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, old: str, new: str) -> None:
        """Rename an entry. Fails if the destination already exists."""
        if self.has(new) or not self._fs.rename(self._child(old), self._child(new)):
            raise FileExistsError(f"could not create {self.path}/{new}")

    def _child(self, name: str):
        return self._to_hadoop(f"{self.path}/{name}")


class OwnedFolder(HadoopFolder):
    """A uniquely named folder created by this run. Only these folders support deletion."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}{uuid4().hex}"
        super().__init__(spark, f"{parent}/{self.name}")
        self.create()

    def remove(self, name: str = "") -> None:
        """Recursively delete the named entry, or the whole folder if `name` is omitted."""
        self._fs.delete(self._child(name), True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._location)
