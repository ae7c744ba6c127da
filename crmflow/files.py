"""File and directory operations on the Hadoop file system that Spark is configured to use."""

from contextlib import closing

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


def resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve(spark, path)
    return fs.exists(hadoop_path)


def is_same_path(spark: SparkSession, path: str, other: str) -> bool:
    """Return whether two paths resolve to the same fully qualified path."""
    (fs, hadoop_path), (other_fs, other_hadoop_path) = resolve(spark, path), resolve(
        spark, other
    )
    return fs.makeQualified(hadoop_path) == other_fs.makeQualified(other_hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    fs, hadoop_path = resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    # Fetch the listing as a single string because each Py4J call is slow.
    paths = _get_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = (
        _get_java_class(spark, "scala.Predef").genericWrapArray(paths).mkString("\n")
    )
    return sorted(path.rpartition("/")[2] for path in listing.splitlines())


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = resolve(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def get_modification_time(spark: SparkSession, path: str) -> int:
    """Return the modification time of a file or directory in epoch milliseconds."""
    fs, hadoop_path = resolve(spark, path)
    return fs.getFileStatus(hadoop_path).getModificationTime()


def write_line(spark: SparkSession, path: str, line: str) -> None:
    """Write a single line to a file, overwriting any existing content."""
    fs, hadoop_path = resolve(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(f"{line}\n".encode())


def read_line(spark: SparkSession, path: str) -> str:
    """Read a file written by ``write_line``, stripping the trailing newline."""
    fs, hadoop_path = resolve(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode().removesuffix("\n")


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    fs, hadoop_path = resolve(spark, path)
    fs.create(hadoop_path, False).close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory to a path that does not exist yet."""
    fs, target_path = resolve(spark, target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(resolve(spark, source)[1], target_path):
        raise OSError(f"Could not move {source} to {target}")


def _get_java_class(spark: SparkSession, class_name: str) -> JavaClass:
    return getattr(spark._jvm, class_name)
