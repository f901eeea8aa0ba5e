"""Path and marker file operations on any Hadoop-compatible file system. Does not read or write table data."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from functools import cached_property
from uuid import uuid4

from py4j.java_gateway import JavaClass, JavaObject
from pyspark import SparkContext


def glob_literal(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


@dataclass(frozen=True)
class Location:
    """A path or URI, resolved with the Spark application's Hadoop configuration."""

    context: SparkContext
    path: str
    # An ancestor directory whose FileSystem instance is reused to avoid another lookup.
    parent: Location | None = field(default=None, compare=False, repr=False)

    def __truediv__(self, name: str) -> Location:
        return Location(self.context, f"{self.path.rstrip('/')}/{name}", parent=self)

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def uri_path(self) -> str:
        """Return the absolute, URI-encoded path without the scheme and host."""
        return self._file_system.makeQualified(self._hadoop_path).toUri().getRawPath()

    def qualified(self) -> str:
        """Return the fully qualified path, including the scheme and host."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def names(self) -> list[str]:
        """List the names of this directory's immediate children, or return an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._file_system.listStatus(self._hadoop_path)
        )

    def starting_with(self, prefix: str) -> list[str]:
        """List the qualified paths of entries whose relative path starts with ``prefix``, without recursing."""
        return [
            entry.getPath().toString() for entry in self._entries_starting_with(prefix)
        ]

    def filled_files(self, prefix: str) -> list[str]:
        """Recursively list the relative paths of non-empty files that start with ``prefix``."""
        root = self.qualified().rstrip("/") + "/"
        paths = []
        pending = self._entries_starting_with(prefix)
        while pending:
            entry = pending.pop()
            if entry.isDirectory():
                pending += self._file_system.listStatus(entry.getPath())
            elif entry.getLen():
                paths.append(entry.getPath().toString().removeprefix(root))
        return paths

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._hadoop_path)

    def child_until_exit(self, prefix: str) -> Location:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        child = self._new_child(prefix)
        self._file_system.deleteOnExit(child._hadoop_path)
        return child

    @contextmanager
    def temporary_child(
        self, prefix: str, *, keep_after_failure: bool = False
    ) -> Iterator[Location]:
        """Create a uniquely named subdirectory and delete it when the block exits."""
        child, succeeded = self._new_child(prefix), False
        try:
            yield child
            succeeded = True
        finally:
            if succeeded or not keep_after_failure:
                self._file_system.delete(child._hadoop_path, True)

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_file = Location(self.context, f"{self.path}.{uuid4().hex}.tmp")
        with closing(self._file_system.create(temp_file._hadoop_path)) as stream:
            stream.write(content)
        temp_file.move_to(self)

    def read_text(self) -> str:
        with closing(self._file_system.open(self._hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def move_to(self, target: Location) -> None:
        """Rename this file to ``target``. An existing file is never overwritten."""
        if target.exists():
            raise FileExistsError(target.path)
        self._file_system.mkdirs(target._hadoop_path.getParent())
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"Could not move {self.path} to {target.path}.")

    def _entries_starting_with(self, prefix: str) -> list[JavaObject]:
        # List and filter because Hadoop's glob fails if any name in the directory contains a colon.
        parent, _, name_prefix = prefix.rpartition("/")
        directory = self / parent if parent else self
        entries = (
            self._file_system.listStatus(directory._hadoop_path)
            if directory.exists()
            else []
        )
        return [
            entry
            for entry in entries
            if entry.getPath().getName().startswith(name_prefix)
        ]

    def _new_child(self, prefix: str) -> Location:
        child = self / f"{prefix}-{uuid4().hex}"
        child.make_folder()
        return child

    @cached_property
    def _hadoop_path(self) -> JavaObject:
        return JavaClass(
            "org.apache.hadoop.fs.Path", self.context._gateway._gateway_client
        )(self.path)

    @cached_property
    def _file_system(self) -> JavaObject:
        if self.parent is not None:
            return self.parent._file_system
        return self._hadoop_path.getFileSystem(self.context._jsc.hadoopConfiguration())
