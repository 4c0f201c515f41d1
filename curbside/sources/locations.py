"""Path utilities for Hadoop-compatible file systems."""

from __future__ import annotations

import re
import uuid
from functools import cached_property

from pyspark.sql import SparkSession

_GLOB_CHARACTERS = re.compile(r"[\\{}\[\]*?]")


class Location:
    """A file or folder accessed through the session's Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def __str__(self) -> str:
        return self.path

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rpartition("/")[2]

    def sibling(self, name: str) -> Location:
        """Return the location of `name` in the same parent folder."""
        return Location(self.spark, self.path.removesuffix(self.name) + name)

    def as_glob(self) -> str:
        """Return a glob pattern that matches only this path."""
        return f"{self._escaped()}{{}}"

    def qualified(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._call("makeQualified").toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._call("exists")

    def is_file(self) -> bool:
        """Return whether the path is a regular file."""
        return self._call("isFile")

    def is_local(self) -> bool:
        """Return whether the path is on a locally mounted file system (the `file` scheme)."""
        return self._call("makeQualified").toUri().getScheme() == "file"

    def names(self, pattern: str = "*") -> list[str]:
        """The sorted names in this folder that match a glob pattern; none if it does not exist."""
        return sorted(status.getPath().getName() for status in self._matches(pattern))

    def holds(self, pattern: str) -> bool:
        """Return whether any entry in this folder matches a glob pattern."""
        return len(self._matches(pattern)) > 0

    def files(self) -> list[str]:
        """List the names of all entries in this folder and its immediate subfolders."""
        return self.names() + self.names("*/*")

    def make_folder(self) -> Location:
        """Create this folder and its parents if they do not exist."""
        self._call("mkdirs")
        return self

    def write_line(self, line: str = "") -> None:
        """Write a single line to a new file. Fails if the file already exists."""
        self.write_bytes(f"{line}\n".encode())

    def write_bytes(self, content: bytes) -> None:
        """Write bytes to a new file. Fails if the file already exists."""
        stream = self._call("create", False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_line(self) -> str:
        """Read the first line of the file."""
        stream = self._call("open")
        try:
            return stream.readLine()
        finally:
            stream.close()

    def move_to(self, target: Location) -> None:
        """Rename this path to `target` on the same file system."""
        if target.exists() or not self._call("rename", target._hadoop_path):
            raise OSError(f"cannot move {self} to {target}")

    def make_owned_folder(self) -> OwnedFolder:
        """Create this folder and return the only handle that can delete it. Fails if it exists."""
        if self.exists():
            raise FileExistsError(self.path)
        self.make_folder()
        return OwnedFolder(self.spark, self.path)

    def make_draft(self) -> OwnedFolder:
        """Create a staging subfolder that is hidden from Spark readers until it is published."""
        return (self / f"_{uuid.uuid4().hex}").make_owned_folder()

    def _matches(self, pattern: str):
        return (
            Location(self.spark, f"{self._escaped()}/{pattern}")._call("globStatus")
            or ()
        )

    def _escaped(self) -> str:
        return _GLOB_CHARACTERS.sub(r"\\\g<0>", self.path)

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _call(self, method: str, *args):
        return getattr(self._file_system, method)(self._hadoop_path, *args)


class OwnedFolder(Location):
    """A folder created by this process. The library never deletes any other path."""

    def publish_as(self, name: str) -> OwnedFolder:
        """Rename the folder to its final name so that all of its contents appear at once."""
        self.move_to(self.sibling(name))
        return OwnedFolder(self.spark, self.sibling(name).path)

    def remove(self) -> None:
        """Recursively delete the folder."""
        self._call("delete", True)

    def remove_at_exit(self) -> None:
        """Mark the folder for recursive deletion when the application exits."""
        self._call("deleteOnExit")


class RotatingFolders:
    """Retains the `kept` most recent owned folders, deleting the oldest when over that limit."""

    def __init__(self, kept: int):
        self._kept = kept
        self._folders: list[OwnedFolder] = []

    def add(self, folder: OwnedFolder) -> None:
        """Add `folder` as the most recent, and delete the oldest if the limit is exceeded."""
        self._folders.append(folder)
        if len(self._folders) > self._kept:
            self._folders.pop(0).remove()
