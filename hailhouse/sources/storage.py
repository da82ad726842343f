"""Listing, move and small text file operations on any file system that Spark can read.

Row data never passes through this module; it is read and written by Spark jobs.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager
from posixpath import basename, dirname
from uuid import uuid4

from pyspark.sql import SparkSession

SINGLE_WRITER_KEY = "spark.hailhouse.singleWriter"

# File systems where rename is atomic and fails if the target exists.
_EXCLUSIVE_RENAME_SCHEMES = ("hdfs", "webhdfs", "swebhdfs")


class UnsafeCommitError(RuntimeError):
    """The file system cannot prevent concurrent writers from committing the same version."""


class Storage:
    """Wraps the Hadoop file system for ``root``, using the session's config and credentials."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self._settings = spark.sparkContext._jsc.hadoopConfiguration()
        self._path = self._hadoop("Path")
        self._files = self._path(root).getFileSystem(self._settings)
        self._is_posix = self._files.getUri().getScheme() == "file"
        # Skip checksums for text: a file and its checksum sidecar cannot be replaced atomically.
        raw_filesystems = self._files.getChildFileSystems() if self._is_posix else None
        self._texts = raw_filesystems[0] if raw_filesystems else self._files

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._files.makeQualified(self._path(path)).toString()

    def uri(self, path: str) -> str:
        """Return the qualified, URI-encoded path, as it appears in ``_metadata.file_path``."""
        return self._path(self.qualified(path)).toUri().toString()

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._files.isDirectory(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._files.getContentSummary(self._path(path)).getLength()

    def names(self, directory: str) -> Iterator[str]:
        """Yield the entry names that Spark would read, or nothing if the directory is missing."""
        if self.exists(directory):
            for status in self._files.listStatus(self._path(directory)):
                name = status.getPath().getName()
                if not name.startswith(("_", ".")):
                    yield name

    def make_folder(self, path: str) -> None:
        self._files.mkdirs(self._path(path))

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. The target must not exist."""
        if self.exists(target):
            raise FileExistsError(target)
        self.make_folder(dirname(target))
        if not self._files.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def move_files(self, source: str, target: str) -> None:
        """Move data files between directories. Their names must not already exist in the target."""
        self.make_folder(target)
        for name in self.names(source):
            if not self._files.rename(
                self._path(source, name), self._path(target, name)
            ):
                raise OSError(f"could not move {source}/{name} to {target}")

    def read_text(self, path: str) -> str | None:
        """Read a small text file, or return None if it does not exist."""
        if not self.exists(path):
            return None
        stream = self._texts.open(self._path(path))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Atomically create or replace a small file, so readers never see a partial write."""
        with self._draft(path, text) as temp_path:
            if self._is_posix:
                os.replace(self._posix(temp_path), self._posix(path))
                return
            rename_enum = self._hadoop("Options$Rename")
            options = self.spark.sparkContext._gateway.new_array(rename_enum, 1)
            options[0] = rename_enum.OVERWRITE
            file_context = self._hadoop("FileContext").getFileContext(
                self._files.getUri(), self._settings
            )
            file_context.rename(self._path(temp_path), self._path(path), options)

    def claim(self, path: str, text: str) -> bool:
        """Atomically create a small file if absent. Exactly one concurrent caller gets True.

        Requires hard links or, as on HDFS, a rename that fails if the target exists. On other
        file systems, the session must set ``SINGLE_WRITER_KEY`` to declare it is the only writer.
        """
        with self._draft(path, text) as temp_path:
            resolved = self._files.resolvePath(self._path(temp_path)).toUri()
            if resolved.getScheme() == "file":
                try:
                    os.link(
                        resolved.getPath(),
                        f"{dirname(resolved.getPath())}/{basename(path)}",
                    )
                except FileExistsError:
                    return False
                return True
            is_single_writer = (
                self.spark.conf.get(SINGLE_WRITER_KEY, "false").lower() == "true"
            )
            if (
                resolved.getScheme() not in _EXCLUSIVE_RENAME_SCHEMES
                and not is_single_writer
            ):
                raise UnsafeCommitError(
                    f"{path} takes one job at a time; set {SINGLE_WRITER_KEY}"
                )
            if not self.exists(path) and self._files.rename(
                self._path(temp_path), self._path(path)
            ):
                return True
            if self.exists(path):
                return False
            raise OSError(f"could not create {path}")

    @contextmanager
    def staging(self, parent: str) -> Iterator[str]:
        """Yield a unique hidden path under ``parent`` and delete anything left there on exit."""
        path = f"{parent}/_staging-{uuid4().hex}"
        try:
            yield path
        finally:
            self._files.delete(self._path(path), True)

    def left_in_staging(self, parent: str) -> Iterator[str]:
        """Yield the ``staging`` directories left under ``parent`` by killed applications."""
        if self.exists(parent):
            for status in self._files.listStatus(self._path(parent)):
                name = status.getPath().getName()
                if name.startswith("_staging-") and status.isDirectory():
                    yield f"{parent}/{name}"

    def folder_until_exit(self, parent: str, prefix: str) -> str:
        """Create a temporary directory under ``parent`` that is deleted on application exit."""
        path = self.qualified(f"{parent}/{prefix}-{uuid4().hex}")
        self.make_folder(path)
        self._files.deleteOnExit(self._path(path))
        return path

    @contextmanager
    def _draft(self, path: str, text: str) -> Iterator[str]:
        with self.staging(dirname(path)) as temp_path:
            stream = self._texts.create(self._path(temp_path))
            try:
                stream.write(text.encode())
            finally:
                stream.close()
            yield temp_path

    def _posix(self, path: str) -> str:
        return self._path(path).toUri().getPath()

    def _hadoop(self, class_name: str):
        return getattr(self.spark._jvm, f"org.apache.hadoop.fs.{class_name}")
