"""Handling of corrupt compressed input files.

Spark decompresses files based on their extension, and fails the whole job if one is corrupt. Its ``ignoreCorruptFiles``
option is unsuitable because it silently keeps the rows read before the corruption. This module instead identifies the
corrupt file, excludes it entirely and retries the job.
"""

import logging
import re
from collections.abc import Callable, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from tillbook.sources import files

log = logging.getLogger(__name__)

# File extensions of the compression formats that Spark reads.
COMPRESSION_EXTENSION_PATTERN = r"\.(?:gz|gzip|bz2|zst|zstd|deflate|lz4|snappy)"

# Java packages of the corresponding codecs.
_CODEC_PACKAGES = (
    "org.apache.hadoop.io.compress.",
    "java.util.zip.",
    "com.github.luben.zstd.",
)


def read_skipping_corrupt_archives(
    spark: SparkSession,
    paths: Sequence[str],
    read_fn: Callable[[Sequence[str]], DataFrame],
) -> tuple[DataFrame, list[str]]:
    """Return the result of ``read_fn`` for the readable files, and the URIs of corrupt ones, each costing one retry.

    ``read_fn`` must eagerly read each file in full. Errors not raised by a codec, such as storage errors, propagate.
    """
    corrupt_uris = []
    while True:
        try:
            return read_fn(paths), corrupt_uris
        except Py4JJavaError as error:
            uri = _get_corrupt_archive_uri(error)
            remaining_paths = [
                path
                for path in paths
                if not (uri and _matches_archive_uri(spark, path, uri))
            ]
            if len(remaining_paths) == len(paths):
                raise
            log.warning("%s can't be unpacked, and is set aside", uri)
            paths, corrupt_uris = remaining_paths, [*corrupt_uris, uri]


def _get_corrupt_archive_uri(error: Py4JJavaError) -> str | None:
    uri, cause = None, error.java_exception
    while cause.getCause() is not None:
        if (
            cause.getClass().getSimpleName() == "SparkException"
            and cause.getCondition() == "FAILED_READ_FILE.NO_HINT"
        ):
            uri = cause.getMessageParameters()["path"]
        cause = cause.getCause()
    trace = cause.getStackTrace()
    return (
        uri
        if len(trace) and trace[0].getClassName().startswith(_CODEC_PACKAGES)
        else None
    )


def _matches_archive_uri(spark: SparkSession, path: str, uri: str) -> bool:
    return bool(
        re.search(rf"{COMPRESSION_EXTENSION_PATTERN}$", path)
    ) and files.to_absolute_path(spark, path) == files.uri_to_path(uri)
