"""File system helpers built on the Hadoop FileSystem API, so they support any path Spark can read."""

import uuid
from collections.abc import Sequence
from contextlib import closing

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

# Spark's committer writes this file last, so it only exists for completed writes.
SUCCESS_MARKER = "_SUCCESS"

# Glob matching everything a completed or interrupted write leaves in its output folder.
_OUTPUT_ENTRIES = "{part-*,part=*,zone=*,_SUCCESS,_temporary,.*.crc,.spark-staging-*}"


def join(folder: str, *names: str) -> str:
    """Join path segments onto a folder path or URI."""
    return "/".join([folder.rstrip("/"), *names])


def names(spark: SparkSession, pattern: str) -> list[str]:
    """List the names of the files and folders that match a glob pattern."""
    return [match.getPath().getName() for match in _glob(spark, pattern)]


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file, a folder or any match of a glob pattern exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path) or len(_glob(spark, path)) > 0


def require_path(spark: SparkSession, path: str, description: str) -> None:
    """Raise ``FileNotFoundError`` naming the missing input if ``path`` does not exist."""
    if not exists(spark, path):
        raise FileNotFoundError(f"No {description} found at {path}")


def get_overwrite_writer(df: DataFrame, folder: str) -> DataFrameWriter:
    """Return a writer that overwrites previous output in ``folder``. Raise if the path contains anything else."""
    spark = df.sparkSession
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return df.write
    entry_count, output_count = (
        len(_glob(spark, join(folder, pattern))) for pattern in ("*", _OUTPUT_ENTRIES)
    )
    if entry_count > output_count or fs.getFileStatus(hadoop_path).isFile():
        raise FileExistsError(
            f"{folder} holds something other than an earlier output, and is left as it is"
        )
    return df.write.mode("overwrite")


def get_completion_time_ms(spark: SparkSession, folder: str) -> int | None:
    """Return when Spark finished writing the folder, in epoch milliseconds, or None if it is missing or incomplete."""
    fs, marker_path = _get_filesystem_and_path(spark, join(folder, SUCCESS_MARKER))
    return (
        fs.getFileStatus(marker_path).getModificationTime()
        if fs.exists(marker_path)
        else None
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a UTF-8 configuration file, such as a policy."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode("utf-8-sig")


def write_text_atomically(
    spark: SparkSession, folder: str, name: str, text: str
) -> None:
    """Create a small file atomically by writing to a temporary path and renaming it."""
    fs, temp_path = _get_filesystem_and_path(
        spark, join(folder, f"_{name}-{uuid.uuid4().hex}")
    )
    with closing(fs.create(temp_path)) as stream:
        stream.write(text.encode())
    if not fs.rename(temp_path, _get_filesystem_and_path(spark, join(folder, name))[1]):
        raise OSError(f"{join(folder, name)} could not be written")


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a folder if it is missing and return its fully qualified URI, which resolves the same on every node."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    return fs.makeQualified(hadoop_path).toString()


def make_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named folder under ``parent`` that is deleted when the application exits."""
    path = join(parent, f"{prefix}-{uuid.uuid4().hex}")
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def remove_temporary_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder created by ``make_temporary_folder`` in this application. No-op for any other path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if fs.cancelDeleteOnExit(hadoop_path):
        fs.delete(hadoop_path, True)


def _glob(spark: SparkSession, pattern: str) -> Sequence:
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return fs.globStatus(hadoop_path) or ()


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
