"""Folder-backed tables that failed or retried writes can't corrupt.

Each write is staged in a hidden folder and then renamed into place as one atomic *commit*. A commit
may carry a tag, such as a streaming batch ID, which acts as an idempotency key: each tag is
committed only once. A table supports one writer at a time.

Before the rename, the commit's name is written to a latest-commit marker and a tag marker. A marker
is valid only if the folder it points to exists, so a write never has to list earlier commits.
"""

import re
import uuid
from dataclasses import dataclass, field
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from brewline.operators.keyed import latest_per_key
from brewline.schemas import to_ddl
from brewline.session import work_folder
from brewline.sources.folders import ANY_FILE_AGE, Folder, staging

APPEND = "append"
REPLACE = "replace"

_COMMIT_NUMBER_DIGITS = 10
_LATEST_COMMIT_MARKER = "_newest"
_SAFE_NAME_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9 ._-]*")
_COMMIT_NAME_PATTERN = re.compile(rf"(\d+)-({APPEND}|{REPLACE})(?:\.(\d+))?-(.+)")


class Commit(NamedTuple):
    """A completed table write. ``mark`` is optional numeric metadata set by the writer."""

    number: int
    kind: str
    mark: int | None
    tag: str
    path: str


def validate_folder_name(name: str) -> str:
    """Check that ``name`` is safe to use as a folder name."""
    if not _SAFE_NAME_PATTERN.fullmatch(name):
        raise ValueError(
            f"{name!r} must be letters and digits, with ' ', '.', '_' or '-' inside."
        )
    return name


@dataclass(frozen=True)
class Table:
    """A table under ``path``, made up of the latest replace commit and all later appends.

    Superseded commits are retained to protect active readers. With ``prune``, which is intended
    for a job's own state, this instance deletes the superseded commits that it wrote.
    """

    spark: SparkSession
    path: str
    schema: str
    file_format: str = "parquet"
    prune: bool = False
    _written: dict[int, list[Folder]] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def with_schema(self, schema: str) -> "Table":
        """Return this table with another read schema. Columns missing from a commit are null."""
        return Table(self.spark, self.path, schema, self.file_format)

    def replace(self, df: DataFrame, tag: str | None = None) -> None:
        """Overwrite the table with ``df``, which may be derived from its current contents."""
        self._write(df, REPLACE, tag)

    def append(self, df: DataFrame, tag: str | None = None) -> None:
        """Append ``df`` to the table."""
        self._write(df, APPEND, tag)

    def rewrite(self, df: DataFrame, mark: int | None = None) -> None:
        """Overwrite like ``replace``, then delete superseded commits written by this instance."""
        self._write(df, REPLACE, None, mark)
        self.release(self.last_commit().number)

    def commit(
        self,
        staged: Folder,
        tag: str | None = None,
        kind: str = APPEND,
        mark: int | None = None,
    ) -> None:
        """Commit files that were already written to a ``staging`` folder."""
        if tag and self.has(tag):
            return
        last = self.last_commit()
        number = last.number + 1 if last else 1
        kind_with_mark = kind if mark is None else f"{kind}.{mark}"
        name = f"{number:0{_COMMIT_NUMBER_DIGITS}d}-{kind_with_mark}-{tag or uuid.uuid4().hex}"
        self._folder.note(_LATEST_COMMIT_MARKER, name)
        tag_markers = [self._folder.note(_tag_marker_path(tag), name)] if tag else []
        target = self._folder / name
        staged.move_to(target)
        self._written[number] = [target, *tag_markers]
        # Retain the previous snapshot in case this commit's batch is retried.
        if self.prune and last and last.kind == REPLACE:
            self.release(last.number)

    def release(self, before: int) -> None:
        """Delete the commits numbered below ``before`` that were written by this instance."""
        for number in [number for number in list(self._written) if number < before]:
            for entry in self._written.pop(number):
                entry.discard()

    def has(self, tag: str) -> bool:
        """Return whether a write with this tag has been committed."""
        return self._noted(_tag_marker_path(tag)) is not None

    def history(self) -> list[Commit]:
        """List all retained commits, including superseded ones, oldest first."""
        return [self._named(name) for name in self._folder.names()]

    def commits(self, before: str | None = None) -> list[Commit]:
        """List the commits in the current snapshot, or in the one preceding the tag ``before``."""
        live: list[Commit] = []
        for commit in self.history():
            if commit.tag == before:
                break
            if commit.kind == REPLACE:
                live.clear()
            live.append(commit)
        return live

    def first_live(self) -> int:
        """Return the first commit number in the current snapshot, or 1 if there are no commits."""
        return next((commit.number for commit in self.commits()), 1)

    def last_commit(self) -> Commit | None:
        """Return the latest commit, if any."""
        name = self._noted(_LATEST_COMMIT_MARKER) or self._folder.last_name()
        return self._named(name) if name else None

    def read(self, before: str | None = None) -> DataFrame:
        """Read the table. A retried batch passes its tag to get its first attempt's snapshot."""
        return self.read_commits(self.commits(before))

    def read_whole(self) -> DataFrame:
        """Read the table with schemas merged across commits, including undeclared columns."""
        declared_df = self.read()
        if not declared_df.inputFiles():
            return declared_df
        paths = [commit.path for commit in self.commits()]
        declared_types = dict(declared_df.dtypes)
        merged_types = dict(self.spark.read.parquet(*paths, mergeSchema=True).dtypes)
        return self.with_schema(
            to_ddl(declared_types | merged_types | declared_types)
        ).read()

    def read_commits(self, commits: list[Commit]) -> DataFrame:
        """Read the rows of the given commits."""
        if not commits:
            return self.spark.createDataFrame([], self.schema).limit(0)
        paths = [commit.path for commit in commits]
        return self.spark.read.load(paths, self.file_format, self.schema)

    def stream(
        self,
        first: int | None = None,
        last: int | None = None,
        batch_bytes: int | None = None,
    ) -> DataFrame:
        """Stream commit ``first`` (default: ``first_live``) and later appends through ``last``.

        Each micro-batch reads all new commits. With ``batch_bytes``, it reads the oldest files
        that fit within the limit, so it may contain a partial commit.
        """
        self._folder.create()
        first = first or self.first_live()
        append_globs = _commit_range_globs(
            first + 1, 10**_COMMIT_NUMBER_DIGITS - 1 if last is None else last
        )
        globs = [
            f"{first:0{_COMMIT_NUMBER_DIGITS}d}-*",
            *(f"{pattern}-{APPEND}*" for pattern in append_globs),
        ]
        if last is not None and last < first:
            globs = [f"{0:0{_COMMIT_NUMBER_DIGITS}d}-*"]
        reader = self.spark.readStream.options(
            recursiveFileLookup=True, maxFileAge=ANY_FILE_AGE
        )
        if batch_bytes:
            reader = reader.option("maxBytesPerTrigger", batch_bytes)
        return reader.load(
            f"{self.path}/{{{','.join(globs)}}}", self.file_format, self.schema
        )

    @cached_property
    def _folder(self) -> Folder:
        return Folder(self.spark, self.path)

    def _noted(self, marker: str) -> str | None:
        name = self._folder.noted(marker)
        return name if name and (self._folder / name).exists() else None

    def _named(self, name: str) -> Commit:
        match = _COMMIT_NAME_PATTERN.fullmatch(name)
        if match is None:
            raise ValueError(f"{self.path} is not a table: it holds {name!r}.")
        number, kind, mark, tag = match.groups()
        return Commit(int(number), kind, mark and int(mark), tag, f"{self.path}/{name}")

    def _write(
        self, df: DataFrame, kind: str, tag: str | None, mark: int | None = None
    ) -> None:
        with staging(self.spark, self.path) as staged:
            df.write.save(staged.path, self.file_format)
            self.commit(staged, tag, kind, mark)


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with the latest row per key by ``order``, regardless of write time.

    Upserts append their rows, and reads deduplicate by key. To keep reads cheap, the upsert after
    every ``max_commits`` commits compacts the table. If a key's latest row matches the SQL
    predicate ``deleted``, it is a tombstone and removes that key.
    """

    table: Table
    keys: tuple[str, ...]
    order: tuple[str, ...]
    deleted: str = "false"
    max_commits: int = 16

    def upsert(self, df: DataFrame, tag: str | None = None) -> None:
        """Upsert ``df`` (one row per key), replacing stored rows that sort earlier by ``order``."""
        last = self.table.last_commit()
        if last is None or last.number % self.max_commits:
            self.table.append(df, tag)
        else:
            merged = self.table.read().unionByName(df)
            self.table.replace(self._winners(merged), tag)

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self._winners(self.table.read())

    def _winners(self, df: DataFrame) -> DataFrame:
        return latest_per_key(df, self.keys, self.order).filter(~expr(self.deleted))


def new_table(spark: SparkSession, label: str, schema: str) -> Table:
    """Create an empty table in the shared work folder."""
    return Table(spark, work_folder(spark, label), schema)


def write_new_table(df: DataFrame, label: str) -> Table:
    """Write ``df`` to a new table in the shared work folder."""
    table = new_table(df.sparkSession, label, to_ddl(dict(df.dtypes)))
    table.replace(df)
    return table


def _tag_marker_path(tag: str) -> str:
    return f"_tags/{validate_folder_name(tag)}"


def _commit_range_globs(low: int, high: int) -> list[str]:
    """Return a compact list of globs matching commit numbers ``low`` through ``high``."""
    patterns = []
    while low <= high:
        wildcards = max(
            n
            for n in range(_COMMIT_NUMBER_DIGITS)
            if low % 10**n == 0 and low + 10**n <= high + 1
        )
        patterns.append(
            f"{low:0{_COMMIT_NUMBER_DIGITS}d}"[: _COMMIT_NUMBER_DIGITS - wildcards]
            + "?" * wildcards
        )
        low += 10**wildcards
    return patterns
