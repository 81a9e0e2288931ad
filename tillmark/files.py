"""Small-file I/O and directory listings for any file system that Spark supports."""

from __future__ import annotations

import os
import re
from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession


def is_hidden(path: str) -> bool:
    """Return whether Spark's readers would skip a file or directory because of its name."""
    return path.rpartition("/")[2].startswith((".", "_"))


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class HadoopFileSystem:
    """Wrapper for the Hadoop FileSystem API, which PySpark does not expose. For metadata only."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark._jvm
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._path = self._java("org.apache.hadoop.fs.Path")

    def _java(self, class_name: str):
        return getattr(self._jvm, class_name)

    def _locate(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._conf), hadoop_path

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, with its scheme and no trailing slash."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString().rstrip("/")

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def is_folder(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        fs, hadoop_path = self._locate(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def stamp(self, path: str) -> str:
        """Return a fingerprint built from the size and modification time."""
        fs, hadoop_path = self._locate(path)
        return (
            f"{self.size(path)}@{fs.getFileStatus(hadoop_path).getModificationTime()}"
        )

    def names(self, folder: str, *, hidden: bool = False) -> list[str]:
        """Return a directory's sorted entry names, or an empty list if it does not exist.

        Hidden entries are included only if ``hidden`` is true.
        """
        fs, hadoop_path = self._locate(folder)
        if not fs.exists(hadoop_path):
            return []
        names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
        return sorted(name for name in names if hidden or not is_hidden(name))

    def copy(self, source: str, target: str) -> None:
        """Copy a file or directory without deleting the source."""
        file_util = self._java("org.apache.hadoop.fs.FileUtil")
        file_util.copy(*self._locate(source), *self._locate(target), False, self._conf)

    def head(self, path: str, max_bytes: int) -> bytes:
        """Read up to ``max_bytes`` bytes from the start of a file."""
        fs, hadoop_path = self._locate(path)
        with closing(fs.open(hadoop_path)) as stream:
            return bytes(stream.readNBytes(max_bytes))

    def first_line(self, path: str) -> str | None:
        """Read the first line of a UTF-8 file, or of any non-empty, visible file in a directory.

        Return None if there is no content.
        """
        fs, hadoop_path = self._locate(path)
        return self._first_line(fs, fs.getFileStatus(hadoop_path))

    def _first_line(self, fs, status) -> str | None:
        if status.isDirectory():
            entries = fs.listStatus(status.getPath())
            visible = (
                entry for entry in entries if not is_hidden(entry.getPath().getName())
            )
            lines = (self._first_line(fs, entry) for entry in visible)
            return next((line for line in lines if line is not None), None)
        decoder = self._java("java.io.InputStreamReader")(
            fs.open(status.getPath()), "UTF-8"
        )
        with closing(self._java("java.io.BufferedReader")(decoder)) as reader:
            line = reader.readLine()
        return line and line.removeprefix("\N{BYTE ORDER MARK}")

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._locate(path)
        with closing(fs.open(hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode("utf-8")

    def write_text(self, path: str, text: str, *, replace: bool = True) -> None:
        """Write a UTF-8 file atomically by writing a hidden temporary file and renaming it.

        With ``replace=False``, only one concurrent writer succeeds; others get ``FileExistsError``.
        """
        fs, hadoop_path = self._locate(path)
        hadoop_path = fs.makeQualified(hadoop_path)
        local_fs_class = self._java(
            "org.apache.hadoop.fs.LocalFileSystem"
        )._java_lang_class
        if is_local := local_fs_class.isInstance(fs):
            # Skip the checksum sidecar so that the file is still readable after a manual edit.
            fs = fs.getRawFileSystem()
        temp_path = self._path(hadoop_path.getParent(), f".{uuid4().hex}.tmp")
        with closing(fs.create(temp_path, False)) as stream:
            stream.write(text.encode("utf-8"))
        if not replace:
            try:
                # A local rename overwrites an existing target, so use a hard link instead.
                # Other file systems reject the rename.
                if is_local:
                    os.link(temp_path.toUri().getPath(), hadoop_path.toUri().getPath())
                elif fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
                    raise FileExistsError(path)
            finally:
                fs.delete(temp_path, False)
        elif not fs.rename(temp_path, hadoop_path):
            # Most non-local file systems need an explicit OVERWRITE option to replace a file.
            overwrite = self._java("org.apache.hadoop.fs.Options$Rename").OVERWRITE
            options = self._java("java.lang.reflect.Array").newInstance(
                overwrite.getClass(), 1
            )
            options[0] = overwrite
            self._java("org.apache.hadoop.fs.FileUtil").rename(
                fs, temp_path, hadoop_path, options
            )

    def new_folder(self, parent: str, prefix: str) -> str:
        """Create a uniquely named directory under ``parent`` and return its path."""
        path = f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}"
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)
        return path


class TemporaryFolder:
    """Temporary directory under ``parent``, deleted by ``remove`` or on application exit."""

    def __init__(self, fs: HadoopFileSystem, parent: str):
        self.path = fs.new_folder(parent, "step")
        self._system, self._location = fs._locate(self.path)
        self._system.deleteOnExit(self._location)

    def remove(self) -> None:
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)
