"""Hadoop file system helpers for operations that Spark's readers and writers do not provide."""

import re
from contextlib import closing
from datetime import datetime, timedelta
from urllib.parse import unquote, urlsplit

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tillbook.session import get_java_class

EPOCH = datetime(1970, 1, 1)

# Raised when reading a file whose write was interrupted before its checksums were written.
_PARTIAL_WRITE_EXCEPTIONS = ("ChecksumException", "EOFException")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing directory."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.isDirectory(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create the directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)


def make_session_folder(spark: SparkSession, path: str) -> None:
    """Create a new temporary directory that is deleted when the application exits."""
    fs, hadoop_path = _resolve(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)


def remove_session_folder(spark: SparkSession, path: str) -> None:
    """Delete a directory created by ``make_session_folder`` in this application. Other paths raise ``ValueError``."""
    fs, hadoop_path = _resolve(spark, path)
    if not fs.cancelDeleteOnExit(hadoop_path):
        raise ValueError(f"{path} was not made by this application.")
    fs.delete(hadoop_path, True)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a possibly relative path."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_child_names(spark: SparkSession, path: str) -> list[str]:
    """Return a directory's sorted entry names, excluding hidden ones that Spark skips, or ``[]`` if it is missing."""
    fs, hadoop_path = _resolve(spark, path)
    if not fs.isDirectory(hadoop_path):
        return []
    children = get_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    # A single Py4J call returns "{parent/a,parent/b}". Fetching thousands of names individually is much slower.
    listing = get_java_class(spark, "org.apache.commons.lang3.ArrayUtils").toString(
        children
    )[1:-1]
    if not listing:
        return []
    parent = children[0].getParent().toString().rstrip("/")
    names = f",{listing}".split(f",{parent}/")[1:]
    return sorted(name for name in names if not name.startswith(("_", ".")))


def get_modification_time(spark: SparkSession, path: str) -> datetime:
    """Return a file's modification time as a naive UTC datetime."""
    fs, hadoop_path = _resolve(spark, path)
    return EPOCH + timedelta(
        milliseconds=fs.getFileStatus(hadoop_path).getModificationTime()
    )


def list_child_modification_times(spark: SparkSession, path: str) -> dict[str, int]:
    """Return each directory entry's modification time in epoch milliseconds, using a single listing."""
    fs, hadoop_path = _resolve(spark, path)
    return {
        status.getPath().getName(): status.getModificationTime()
        for status in fs.listStatus(hadoop_path)
    }


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file. Return an empty string if it is missing or the file system reports it as corrupt."""
    fs, hadoop_path = _resolve(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    try:
        with closing(fs.open(hadoop_path)) as stream:
            return get_java_class(spark, "org.apache.commons.io.IOUtils").toString(
                stream, "UTF-8"
            )
    except Py4JJavaError as error:
        if error.java_exception.getClass().getSimpleName() in _PARTIAL_WRITE_EXCEPTIONS:
            return ""
        raise


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small file."""
    fs, hadoop_path = _resolve(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(text.encode())


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark's readers treat a name like ``part[1].csv`` literally."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path)


def extract_relative_path(uri: Column, root: str) -> Column:
    """Convert a column of URIs to paths relative to ``root``, which must be in ``to_absolute_path`` format."""
    path = F.regexp_replace(uri, r"\A[^:/]+:(?://[^/]*)?", "")
    return F.substr(
        F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B"))), F.lit(len(root) + 2)
    )


def uri_to_path(uri: str) -> str:
    """Return the decoded path component of a URI reported by Spark."""
    return unquote(urlsplit(uri).path)


def to_absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, in the same format as ``uri_to_path``."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def _resolve(spark: SparkSession, path: str):
    hadoop_path = get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
