"""File operations using the Hadoop FileSystem API, so they work on any path Spark can read."""

from collections.abc import Iterable

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def first_existing_path(spark: SparkSession, paths: Iterable[str]) -> str | None:
    return next((path for path in paths if exists(spark, path)), None)


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file or directory tree, or 0 if the path does not exist."""
    fs, hadoop_path = _resolve(spark, path)
    return (
        fs.getContentSummary(hadoop_path).getLength() if fs.exists(hadoop_path) else 0
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, without a trailing slash."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString().rstrip("/")


def is_complete(spark: SparkSession, dataset_path: str) -> bool:
    """Check for the ``_SUCCESS`` marker, which indicates that the Spark write finished."""
    return exists(spark, f"{dataset_path}/_SUCCESS")


def children(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in ``directory``, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_complete_datasets(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of the fully written datasets directly under ``directory``."""
    return [
        name
        for name in children(spark, directory)
        if is_complete(spark, f"{directory}/{name}")
    ]


def rename_no_overwrite(spark: SparkSession, path: str, target: str) -> None:
    """Atomically move a fully written file to ``target``. Raise FileExistsError if the target exists."""
    (fs, src_path), (_, dst_path) = _resolve(spark, path), _resolve(spark, target)
    fs.mkdirs(dst_path.getParent())
    if fs.exists(dst_path) or not fs.rename(src_path, dst_path):
        raise FileExistsError(target)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


class OwnedDirectory:
    """A directory created by this process. Existing paths are rejected so that it only deletes its own data."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._system, self._location = _resolve(spark, path)
        if self._system.exists(self._location):
            raise FileExistsError(path)
        self._system.mkdirs(self._location)

    def remove(self) -> None:
        self._system.delete(self._location, True)
