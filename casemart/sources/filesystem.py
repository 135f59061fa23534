"""List folders and read and write small text files on any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on any file system that Spark can access. Names are paths relative to its root."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = str(root).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._hadoop_path(self.root).getFileSystem(hadoop_conf)

    @property
    def uri(self) -> str:
        """The folder's fully qualified URI, including the file system scheme."""
        return (
            self._fs.makeQualified(self._hadoop_path(self.root)).toUri().toASCIIString()
        )

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._resolve(name))

    def children(self, name: str) -> list[str]:
        """Return the sorted entry names in a subfolder, excluding the hidden entries that Spark also skips."""
        return sorted(self._listing(name))

    def sizes(self, name: str) -> dict[str, int]:
        """Return the size in bytes of each of a subfolder's ``children``."""
        return {child: status.getLen() for child, status in self._listing(name).items()}

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raises ``FileExistsError`` if it already exists."""
        target_path = self._resolve(name)
        temp_path = self._hadoop_path(target_path.getParent(), f".{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(self.path(name))

    def _listing(self, name: str) -> dict:
        statuses = self._fs.listStatus(self._resolve(name)) if self.exists(name) else []
        status_by_name = {status.getPath().getName(): status for status in statuses}
        return {
            child: status
            for child, status in status_by_name.items()
            if not child.startswith(("_", "."))
        }

    def _resolve(self, name: str):
        return self._hadoop_path(self.path(name))
