"""Directory listing and small-file I/O for any file system that Spark can access."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from functools import cache

from py4j.java_gateway import JavaClass
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    col,
    length,
    lit,
    replace,
    substr,
    substring_index,
    url_decode,
    when,
)

_SCHEME_PATTERN = "^[^:/]+:(//[^/]*)?"

# Read limit for the first line. Anything longer is assumed not to be a header.
_MAX_FIRST_LINE_BYTES = 1 << 24


def without_wildcards(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def strip_scheme(path: str) -> str:
    """Strip the URI scheme and authority, which can be written in several equivalent ways."""
    return re.sub(_SCHEME_PATTERN, "", path)


def input_file_path() -> Column:
    """Return the path of each row's source file, without the URI scheme and authority."""
    uri = col("_metadata.file_path")
    decoded_uri = url_decode(replace(uri, lit("+"), lit("%2B")))
    path = when(uri.contains("%"), decoded_uri).otherwise(uri)
    prefix = when(uri.contains("://"), substring_index(uri, "/", 3))
    return substr(path, length(prefix.otherwise(substring_index(uri, "/", 1))) + 1)


class Location:
    """A path on HDFS, an object store or local disk, resolved with the session's Hadoop config."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        hadoop_path = self._hadoop("fs.Path")(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(hadoop_path)
        self._text = self._path.toString()

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> Location:
        return Location(self._spark, f"{self}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        return self.exists() and self._fs.getFileStatus(self._path).isDirectory()

    def file_names(self) -> list[str]:
        """Return the sorted names of the files directly in this folder."""
        return self._names(folders=False)

    def folder_names(self) -> list[str]:
        """Return the sorted names of this folder's immediate subfolders."""
        return self._names(folders=True)

    def _names(self, folders: bool) -> list[str]:
        entries = self._fs.listStatus(self._path)
        return sorted(
            e.getPath().getName() for e in entries if e.isDirectory() == folders
        )

    def files_below(self) -> list[str]:
        """Recursively list the paths of all files under this folder."""
        files = [f"{self}/{name}" for name in self.file_names()]
        return files + [
            file for name in self.folder_names() for file in (self / name).files_below()
        ]

    def matches(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern, relative to this folder."""
        glob_path = self._hadoop("fs.Path")(
            f"{without_wildcards(self._text)}/{pattern}"
        )
        paths = (
            entry.getPath().toString() for entry in self._fs.globStatus(glob_path) or ()
        )
        depth = len(pattern.split("/"))
        return sorted("/".join(path.split("/")[-depth:]) for path in paths)

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def first_line(self) -> str | None:
        """Read the first line of a text file as Spark would, decompressing it if needed."""
        line = self._hadoop("io.Text")()
        try:
            with closing(self._fs.open(self._path)) as stream:
                codecs = self._hadoop("io.compress.CompressionCodecFactory")(
                    self._fs.getConf()
                )
                codec = codecs.getCodec(self._path)
                decompressed = codec.createInputStream(stream) if codec else stream
                with closing(self._hadoop("util.LineReader")(decompressed)) as reader:
                    bytes_read = reader.readLine(
                        line, _MAX_FIRST_LINE_BYTES, _MAX_FIRST_LINE_BYTES
                    )
        except Py4JJavaError as error:
            raise OSError(error.java_exception.toString()) from error
        except PySparkException as error:
            raise OSError(str(error)) from error
        if bytes_read >= _MAX_FIRST_LINE_BYTES:
            raise OSError("the first line does not end")
        return (
            bytes(line.copyBytes()).decode("utf-8-sig", errors="replace")
            if bytes_read
            else None
        )

    def copy_to(self, target: Location) -> None:
        """Copy this file. An existing target is never overwritten."""
        copy = self._hadoop("fs.FileUtil").copy
        hadoop_conf = self._fs.getConf()
        copy(self._fs, self._path, target._fs, target._path, False, False, hadoop_conf)

    @contextmanager
    def create(self) -> Iterator[Callable[[bytes], None]]:
        """Create this file, which must not exist, and yield a function that appends bytes to it."""
        stream = self._fs.create(self._path, False)
        try:
            yield stream.write
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create this file containing `text`. An existing file is never overwritten."""
        folder, name = self._text.rsplit("/", 1)
        temp_file = Location(self._spark, f"{folder}/_{name}.{uuid.uuid4().hex}")
        with temp_file.create() as write:
            write(text.encode())
        temp_file.move_to(self)

    def move_to(self, target: Location) -> None:
        """Rename this file or folder. An existing target is never overwritten."""
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise FileExistsError(f"cannot create {target}")

    def _hadoop(self, name: str) -> JavaClass:
        return _java_class(self._spark._jvm, f"org.apache.hadoop.{name}")


# Cache class lookups, since each takes several round trips to the JVM.
_java_class = cache(getattr)


class ManagedFolder(Location):
    """A new, uniquely named folder. This is the only kind of location that supports deletion."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str = ""):
        super().__init__(spark, f"{parent}/{prefix}{uuid.uuid4().hex}")

    def delete(self) -> None:
        self._fs.cancelDeleteOnExit(self._path)
        self._fs.delete(self._path, True)

    def delete_within(self, path: str) -> None:
        """Delete `path`, which must be this folder or a path under it."""
        target = Location(self._spark, path)
        if not f"{target}/".startswith(f"{self}/"):
            raise ValueError(f"{target} is not within {self}")
        self._fs.delete(target._path, True)

    def delete_on_exit(self) -> None:
        """Create the folder and register it for deletion when the application exits."""
        self.make_folder()
        self._fs.deleteOnExit(self._path)
