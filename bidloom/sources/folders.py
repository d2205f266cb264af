"""Folder operations on any file system Spark supports: local, HDFS or an object store."""

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A path wrapper providing the file system operations that the DataFrame API lacks."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def exists(self) -> bool:
        file_system, path = self.in_hadoop()
        return file_system.exists(path)

    def is_same(self, other: "Folder") -> bool:
        """Return whether both refer to the same location. Comparing child paths normalises suffixes like ``/.``."""
        children = ((folder / "child").in_hadoop() for folder in (self, other))
        self_path, other_path = (
            file_system.makeQualified(path) for file_system, path in children
        )
        return self_path.equals(other_path)

    def names(self) -> list[str]:
        """List non-hidden entry names in sorted order. A missing folder has none; a file returns its own name."""
        file_system, path = self.in_hadoop()
        if not file_system.isDirectory(path):
            return [path.getName()] if file_system.exists(path) else []
        # Fetch all paths from the JVM as one string, since a Py4J call per path would take longer than the listing.
        paths = getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            file_system.listStatus(path)
        )
        if not len(paths):
            return []
        joined_paths = (
            ","
            + getattr(self.spark._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
                paths
            )[1:-1]
        )
        names = joined_paths.split(f",{paths[0].getParent().toString().rstrip('/')}/")[
            1:
        ]
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def create(self) -> None:
        file_system, path = self.in_hadoop()
        if not file_system.mkdirs(path):
            raise OSError(f"cannot create {self.path}")

    def rename(self, target: "Folder") -> bool:
        file_system, path = self.in_hadoop()
        return file_system.rename(path, target.in_hadoop()[1])

    def stamp(self) -> tuple[int, int] | None:
        """Return the size in bytes and modification time for change detection, or None if the path is missing."""
        file_system, path = self.in_hadoop()
        if not file_system.exists(path):
            return None
        return (
            file_system.getContentSummary(path).getLength(),
            file_system.getFileStatus(path).getModificationTime(),
        )

    def in_hadoop(self) -> tuple[JavaObject, JavaObject]:
        """Return the Hadoop ``FileSystem`` and ``Path`` for this folder."""
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
