"""Paths on any file system the session can access: local, HDFS or an object store."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass
from functools import cached_property
from itertools import islice
from typing import Any, NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

FEW_FILES = 200
_TRUNCATION_ERRORS = ("ChecksumException", "EOFException")


class DataFile(NamedTuple):
    """File metadata from a directory listing."""

    path: str
    size: int
    modified_at: int


@dataclass(frozen=True)
class Location:
    """A file or directory accessed through the Hadoop FileSystem API. Intended for metadata only."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def __str__(self) -> str:
        return self.path

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def is_file(self) -> bool:
        return self._file_system.isFile(self._hadoop_path)

    def uri(self) -> str:
        """Return the fully qualified URI, so that equivalent paths compare equal."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        # Fetching the entries individually would take several JVM calls per entry.
        jvm = self.spark._jvm
        statuses = self._file_system.listStatus(self._hadoop_path)
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined_paths = (
            getattr(jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        )
        return sorted(
            path.rpartition("/")[2] for path in joined_paths.split("\0") if path
        )

    def data_files(self) -> Iterator[DataFile]:
        """Yield this file, or the files under this directory that Spark would read."""
        for status in self._file_system.listStatus(self._hadoop_path):
            path = status.getPath().toString()
            if path.rsplit("/", 1)[-1].startswith(("_", ".")):
                continue
            if status.isDirectory():
                yield from Location(self.spark, path).data_files()
            else:
                yield DataFile(path, status.getLen(), status.getModificationTime())

    def first_line(self) -> str:
        """Read the text before the first line feed, decompressing the file if needed."""
        jvm = self.spark._jvm
        codec_factory = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
            self._configuration
        )
        codec = codec_factory.getCodec(self._hadoop_path)
        stream = self._file_system.open(self._hadoop_path)
        if codec is not None:
            stream = codec.createInputStream(stream)
        with closing(
            jvm.java.util.Scanner(stream, "UTF-8").useDelimiter("\n")
        ) as scanner:
            return scanner.next() if scanner.hasNext() else ""

    def read_json(self) -> dict[str, Any] | None:
        """Read a small JSON file, returning ``None`` if it is missing or truncated."""
        if not self.exists():
            return None
        try:
            with closing(self._file_system.open(self._hadoop_path)) as stream:
                return json.loads(stream.readAllBytes())
        except json.JSONDecodeError:
            return None
        except Py4JJavaError as error:
            if error.java_exception.getClass().getSimpleName() in _TRUNCATION_ERRORS:
                return None
            raise

    def write_json(self, content: dict[str, Any]) -> None:
        self.write_bytes(json.dumps(content).encode())

    def write_bytes(self, content: bytes) -> None:
        with closing(self._file_system.create(self._hadoop_path)) as stream:
            stream.write(bytearray(content))

    def create_until_exit(self) -> None:
        """Create this directory, which must not exist, and delete it on application exit."""
        self.create()
        self._file_system.deleteOnExit(self._hadoop_path)

    @contextmanager
    def created_for_a_while(self) -> Iterator[None]:
        """Create this directory, which must not exist, and delete it when the block exits."""
        self.create()
        try:
            yield
        finally:
            self._file_system.delete(self._hadoop_path, True)

    def create(self) -> None:
        """Create this directory, raising ``FileExistsError`` if it already exists."""
        if self.exists():
            raise FileExistsError(self.path)
        self._file_system.mkdirs(self._hadoop_path)

    @cached_property
    def _configuration(self) -> Any:
        return self.spark.sparkContext._jsc.hadoopConfiguration()

    @cached_property
    def _hadoop_path(self) -> Any:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self) -> Any:
        return self._hadoop_path.getFileSystem(self._configuration)


def fingerprint(locations: Iterable[Location]) -> str:
    """Return a digest that changes when a data file in ``locations`` is added, removed or rewritten."""
    listings = [_fingerprint_files(location) for location in locations]
    return hashlib.sha256(json.dumps(listings).encode()).hexdigest()[:20]


def _fingerprint_files(location: Location) -> list[Any]:
    """Return the file listing if it is small, otherwise a checksum of it computed by Spark."""
    files = sorted(islice(location.data_files(), FEW_FILES + 1))
    if len(files) <= FEW_FILES:
        return files
    listing_df = location.spark.read.load(
        location.path, "binaryFile", recursiveFileLookup=True
    )
    return list(
        listing_df.selectExpr(
            "bit_xor(xxhash64(path, length, modificationTime))"
        ).first()
    )
