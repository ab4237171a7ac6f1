"""File and directory helpers for any Hadoop-compatible file system."""

import uuid
from urllib.parse import unquote

from py4j.java_gateway import JavaClass
from pyspark.sql import DataFrame, SparkSession


class Location:
    """A file or directory identified by a path or a Hadoop URI such as ``hdfs://`` or ``s3a://``."""

    def __init__(self, spark: SparkSession, uri: str):
        self.uri = uri.rstrip("/")
        self._spark = spark
        self._path = self._java_class("org.apache.hadoop.fs.Path")(uri)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self.uri}/{name}")

    @property
    def name(self) -> str:
        return self._path.getName()

    @property
    def parent(self) -> "Location":
        return Location(
            self._spark, self._fs.makeQualified(self._path).getParent().toString()
        )

    def qualified(self) -> str:
        """Return the fully qualified URI, including the scheme."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def modified(self) -> int:
        """Return the last modification time in epoch milliseconds."""
        return self._fs.getFileStatus(self._path).getModificationTime()

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        paths = self._java_class("org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._fs.listStatus(self._path)
        )
        if not len(paths):
            return []
        # Fetch the listing as a single string, "{uri,uri}", because one Py4J call per entry is slow.
        listing = self._java_class("org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )
        return sorted(
            f",{listing[1:-1]}".split(f",{paths[0].getParent().toString()}/")[1:]
        )

    def make_folder(self) -> None:
        if not self._fs.mkdirs(self._path):
            raise OSError(f"cannot create the folder {self.uri}")

    def make_empty_file(self) -> None:
        """Create an empty file, failing if the path already exists."""
        self._fs.create(self._path, False).close()

    def move_to(self, target: "Location") -> None:
        """Rename this file or directory, failing if the target already exists."""
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(f"cannot move {self.uri} to {target.uri}")

    def _java_class(self, name: str) -> JavaClass:
        return getattr(self._spark._jvm, name)


class TemporaryFolder(Location):
    """A uniquely named directory, created on construction and deleted on application exit.

    This is the only type of location that this library ever deletes.
    """

    def __init__(self, parent: Location, prefix: str):
        super().__init__(parent._spark, f"{parent.uri}/{prefix}-{uuid.uuid4().hex}")
        self.make_folder()
        self._fs.deleteOnExit(self._path)

    def keep(self) -> None:
        """Cancel deletion on application exit."""
        self._fs.cancelDeleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the directory immediately."""
        self._fs.delete(self._path, True)
        self.keep()


def input_size(df: DataFrame, max_files: int) -> int | None:
    """Return the total input file size in bytes, or None if there are no files or more than ``max_files``."""
    # Keep the list in the JVM until its length is checked, since a landing directory may hold millions of files.
    files = () if df.isStreaming else df._jdf.inputFiles()
    if not 0 < len(files) <= max_files:
        return None
    return sum(Location(df.sparkSession, unquote(file)).size() for file in files)


def has_multiple_files(df: DataFrame) -> bool:
    """Return whether the DataFrame has more than one input file."""
    return len(df._jdf.inputFiles()) > 1


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the ``uri`` of every input file, including empty files that a scan skips."""
    spark = df.sparkSession
    uris = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    uri_dataset = spark._jsparkSession.createDataset(
        uris, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(uri_dataset.toDF(), spark).toDF("uri")
