"""File system operations that DataFrame readers and writers do not provide."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A path on any file system accessible through the session's Hadoop configuration."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def parent(self) -> Location:
        fs, path = self._hadoop()
        return Location(self.spark, fs.makeQualified(path).getParent().toString())

    def exists(self) -> bool:
        fs, path = self._hadoop()
        return fs.exists(path)

    def create_folder(self) -> None:
        fs, path = self._hadoop()
        if not fs.mkdirs(path):
            raise OSError(f"cannot create {self.path}")

    def names(self, pattern: str = "[^_.]*") -> list[str]:
        """Return the sorted names of directory entries matching a glob, excluding hidden entries by default."""
        entries = self._glob(pattern)
        if not len(entries):
            return []
        # Join the paths in the JVM to avoid one Py4J call per entry.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(entries)
        joined_paths = self._java("scala.Predef").genericWrapArray(paths).mkString("\0")
        return sorted(path.rsplit("/", 1)[-1] for path in joined_paths.split("\0"))

    def count(self, pattern: str) -> int:
        """Count directory entries matching a glob without fetching their names."""
        return len(self._glob(pattern))

    def move_to(self, target: Location) -> None:
        """Rename this path. Raises `FileExistsError` rather than overwriting an existing target."""
        fs, path = self._hadoop()
        if target.exists():
            raise FileExistsError(target.path)
        if not fs.rename(path, target._hadoop()[1]):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def remember(self, name: str, default_factory: Callable[[], str]) -> str:
        """Read the named metadata file in this directory, creating it from `default_factory` if it is missing."""
        metadata_file = self / name
        if not metadata_file.exists():
            temp_file = self / f"_{name}-{uuid.uuid4().hex}"
            temp_file._write(default_factory())
            temp_file.move_to(metadata_file)
        return metadata_file.read_text()

    def read_text(self) -> str:
        fs, path = self._hadoop()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def new_scratch_folder(self, prefix: str) -> ScratchFolder:
        """Create a uniquely named temporary subdirectory and register it for deletion on application exit."""
        scratch_dir = ScratchFolder(
            self.spark, (self / f"{prefix}-{uuid.uuid4().hex}").path
        )
        scratch_dir.create_folder()
        fs, path = scratch_dir._hadoop()
        fs.deleteOnExit(path)
        return scratch_dir

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)

    def _hadoop(self):
        path = self._java("org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def _glob(self, pattern: str):
        fs, path = self._hadoop()
        if not fs.exists(path):
            return []
        return fs.listStatus(
            path, self._java("org.apache.hadoop.fs.GlobFilter")(pattern)
        )

    def _write(self, text: str) -> None:
        fs, path = self._hadoop()
        stream = fs.create(path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()


class ScratchFolder(Location):
    """A temporary directory from `new_scratch_folder`. When used as a context manager, it is deleted on exit."""

    def __enter__(self) -> ScratchFolder:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.discard()

    def discard(self) -> None:
        fs, path = self._hadoop()
        # Only directories created by this application are registered for deletion, so nothing else can be removed.
        if fs.cancelDeleteOnExit(path):
            fs.delete(path, True)
