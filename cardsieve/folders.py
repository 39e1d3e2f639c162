"""Directory operations on any Hadoop-compatible file system.

This library never deletes or overwrites data. Output is written to a hidden staging path and then
renamed into place, so readers never see a partial write.
"""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress

from pyspark.sql import SparkSession


class Folder:
    """A path on shared storage; ``folder / name`` returns a child path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)

    def __truediv__(self, name: object) -> "Folder":
        return Folder(self.spark, posixpath.join(self.path, str(name)))

    def __str__(self) -> str:
        return self.path

    @property
    def parent(self) -> "Folder":
        return Folder(self.spark, posixpath.dirname(self.path.rstrip("/")) or ".")

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def create(self) -> "Folder":
        fs, path = self._resolve()
        if not fs.mkdirs(path):
            raise OSError(f"cannot create {self}")
        return self

    def names(self) -> list[str]:
        """Return sorted non-hidden entry names, or an empty list if the folder does not exist."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return []
        names = (status.getPath().getName() for status in fs.listStatus(path))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def absolute_path(self) -> str:
        """Return the absolute path without the scheme or host."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toUri().getPath()

    def uri(self) -> str:
        """Return the fully qualified URI, for libraries unaware of Spark's default file system."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toUri().toASCIIString()

    def set_modified(self, epoch_millis: int) -> None:
        fs, path = self._resolve()
        fs.setTimes(path, epoch_millis, -1)

    def move_to(self, target: "Folder") -> None:
        """Rename this path to ``target``, which must not already exist."""
        fs, source = self._resolve()
        _, destination = target._resolve()
        if fs.exists(destination):
            raise FileExistsError(target.path)
        fs.mkdirs(destination.getParent())
        if not fs.rename(source, destination):
            raise OSError(f"cannot move {self} to {target}")

    @contextmanager
    def staged(self) -> Iterator["Folder"]:
        """Yield a hidden staging path and rename it to this folder if the block succeeds."""
        staging_dir = self.parent / f"_staged-{uuid.uuid4().hex}"
        yield staging_dir
        staging_dir.move_to(self)

    def reserve(self, count: int) -> int:
        """Exclusively reserve ``count`` consecutive sequence numbers and return the first.

        Each reservation is a subfolder named after the start of its range and committed by rename,
        so only one concurrent writer succeeds. A marker inside records the range's end and owner.
        """
        while True:
            last_start = max(map(int, self.names()), default=None)
            start = (
                0
                if last_start is None
                else int((self / last_start).names()[0].split("-")[0])
            )
            marker = f"{start + max(count, 1)}-{uuid.uuid4().hex}"
            with suppress(FileExistsError), (self / start).staged() as staging_dir:
                (staging_dir / marker).create()
            if (self / start / marker).exists():
                return start

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
