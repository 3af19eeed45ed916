"""List and move folders on any file system that Spark is configured to use."""

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop-compatible file system. Its methods never delete or overwrite data."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._file_system = self._child("").getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _child(self, name: str):
        return self._to_path(f"{self.path}/{name}")

    def has(self, name: str) -> bool:
        return self._file_system.exists(self._child(name))

    def names(self, subfolder: str = "") -> list[str]:
        """Return the sorted entry names in the folder or a subfolder, or an empty list if it does not exist."""
        if not self.has(subfolder):
            return []
        statuses = self._file_system.listStatus(self._child(subfolder))
        return sorted(
            statuses[index].getPath().getName() for index in range(len(statuses))
        )

    def usage(self, subfolder: str) -> tuple[int, int]:
        """Return the file count and total size in bytes of a subfolder."""
        summary = self._file_system.getContentSummary(self._child(subfolder))
        return summary.getFileCount(), summary.getLength()

    def make(self, subfolder: str) -> None:
        self._file_system.mkdirs(self._child(subfolder))

    def move(self, source: str, destination: str) -> None:
        self.make(destination.rpartition("/")[0])
        if self.has(destination) or not self._file_system.rename(
            self._child(source), self._child(destination)
        ):
            raise OSError(f"Cannot move {source} to {destination} in {self.path}.")
