"""Directory operations on the Hadoop file system that Spark resolves for a path."""

import json
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Effectively disables maxFileAge: file streams skip files much older than the newest one, and a
# copied file may keep its original modification time.
ANY_FILE_AGE = "36500d"

_VISIBLE_FILE_GLOB = "[^_.]*"
_INCOMPLETE_MARKER_ERRORS = (
    "FileNotFoundException",
    "ChecksumException",
    "EOFException",
)


class Folder:
    """A path on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._spark = spark
        self._made_in_this_run = False
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @classmethod
    def fresh(cls, spark: SparkSession, prefix: str) -> "Folder":
        """Return a unique directory path that the current run owns and may therefore delete."""
        folder = cls(spark, f"{prefix}{uuid.uuid4().hex}")
        folder._made_in_this_run = True
        return folder

    def __truediv__(self, name: str) -> "Folder":
        child = Folder(self._spark, f"{self.path}/{name}")
        # Only direct children inherit ownership by the current run, which excludes "..".
        child._made_in_this_run = (
            self._made_in_this_run and child._path.getParent() == self._path
        )
        return child

    def names(self, pattern: str = _VISIBLE_FILE_GLOB) -> list[str]:
        """Return the sorted entry names matching a glob; by default, those visible to Spark."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def last_name(self) -> str | None:
        """Return the last entry of ``names``. Much cheaper than fetching a large listing."""
        statuses = self._matches(_VISIBLE_FILE_GLOB)
        return statuses[len(statuses) - 1].getPath().getName() if statuses else None

    def partitions(self) -> dict[str, "Folder"]:
        """Return the ``column=value`` partition directories, keyed by partition value."""
        return {name.partition("=")[2]: self / name for name in self.names()}

    def uri(self) -> str:
        """Return the fully qualified URI, as Spark reports it in file metadata."""
        return self._files.makeQualified(self._path).toUri().toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def size(self) -> int:
        """Return the total size of all files in the directory, in bytes."""
        return self._files.getContentSummary(self._path).getLength()

    def modified(self) -> int:
        """Return the directory's modification time in epoch milliseconds."""
        return self._files.getFileStatus(self._path).getModificationTime()

    def note(self, name: str, value: object) -> "Folder":
        """Write a small value to a JSON marker file in the directory and return its path."""
        marker = self / name
        with closing(self._files.create(marker._path, True)) as file:
            file.write(json.dumps([value]).encode())
        marker._made_in_this_run = True
        return marker

    def noted(self, name: str) -> object:
        """Return the value written by ``note``, or ``None`` if its file is missing or partial."""
        try:
            with closing(self._files.open((self / name)._path)) as file:
                return json.loads(file.readAllBytes())[0]
        except json.JSONDecodeError:
            return None
        except Py4JJavaError as error:
            if (
                error.java_exception.getClass().getSimpleName()
                in _INCOMPLETE_MARKER_ERRORS
            ):
                return None
            raise

    def create(self) -> None:
        """Create the directory and its parents if they don't exist."""
        self._files.mkdirs(self._path)

    def move_to(self, target: "Folder") -> None:
        """Rename the directory so that all its files become visible at ``target`` at once."""
        self._files.mkdirs(target._path.getParent())
        if self._files.exists(target._path) or not self._files.rename(
            self._path, target._path
        ):
            raise OSError(f"Could not move {self.path} to {target.path}.")
        target._made_in_this_run = self._made_in_this_run

    def discard(self) -> None:
        """Delete a marker file or ``fresh`` directory, even after it has been moved.

        Raises ``PermissionError`` if the current run doesn't own the path.
        """
        if not self._made_in_this_run:
            raise PermissionError(f"{self.path} wasn't made in this run.")
        self._files.delete(self._path, True)

    def _matches(self, pattern: str) -> Sequence:
        escaped_path = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.path)
        return (
            self._files.globStatus(
                Folder(self._spark, f"{escaped_path}/{pattern}")._path
            )
            or []
        )


@contextmanager
def staging(spark: SparkSession, root: str) -> Iterator[Folder]:
    """Yield a new hidden staging directory under ``root`` and delete what is left in it on exit."""
    staging_dir = Folder.fresh(spark, f"{root}/_staging/")
    try:
        yield staging_dir
    finally:
        staging_dir.discard()
