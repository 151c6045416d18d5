"""Versioned Parquet tables with atomic commits.

Spark's overwrite mode deletes a table before writing the new data, so a failed write loses the table. Here each write
goes to a new numbered folder and is committed by publishing a manifest. The latest manifest lists the table's data
folders, so a read is always a plain scan and an update rewrites only the affected partitions::

    fct_customer_monthly_activity/000001/part=2023/     referenced by the manifest in 000002
    fct_customer_monthly_activity/000001/part=2024/     superseded
    fct_customer_monthly_activity/000002/part=2024/     referenced by the manifest in 000002
    fct_customer_monthly_activity/000003/               no manifest: an interrupted write, ignored by readers

Each table supports one writer at a time. A run deletes only folders it wrote itself; ``superseded`` lists the others.
"""

import json
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from itertools import chain, islice
from typing import Any, NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tenura.functions.key_sets import KeySet
from tenura.functions.rows import create_local_df, union_all
from tenura.session import enable_concurrent_writers
from tenura.sources.files import Location, ManagedFolder
from tenura.sources.scratch import materialize, create_scratch_folder, scratch_scope

MANIFEST = "_manifest.json"
# Target bucket size for tables that are hash-partitioned by key.
BUCKET_BYTES = 128 << 20
# After this many appends, folders smaller than a bucket are compacted into one.
MAX_FOLDERS = 64
# A restart replays only the most recent batches, so older batch names can be discarded.
MAX_BATCH_NAMES = 10_000

_COMMITS_FOLDER = "_commits"
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": 1000}


class _Version(NamedTuple):
    """A table manifest. ``layout`` is the SQL partition expression, and ``parts`` maps partitions to their folders."""

    folder: str = ""
    schema: dict[str, Any] | None = None
    as_of: str | None = None
    batches: Sequence[str] = ()
    layout: str | None = None
    parts: dict[str, list[str]] = {}
    awaits: str | None = None

    def folders(self, near: DataFrame | None = None) -> list[str]:
        """Return the data folders, optionally pruned to the partitions that the rows in ``near`` map to."""
        parts = self.parts
        if near is not None and self.layout:
            parts = {
                f"part={part_id}"
                for (part_id,) in near.select(_partition_column(self.layout))
                .distinct()
                .collect()
            }
        return [folder for part in sorted(parts) for folder in self.parts.get(part, [])]


class Warehouse:
    """A folder of versioned tables. Without ``root``, it uses scratch storage that lasts until the application exits.

    Writes tagged with ``batches`` are idempotent: they are skipped if all those batches were already applied. Columns
    prefixed with an underscore are internal and are returned only when reading with ``bookkeeping=True``.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else create_scratch_folder(spark)
        self._own: dict[tuple[str, str], ManagedFolder] = {}
        self._pending: str | None = None

    def namespace(self, name: str) -> Self:
        """Return a warehouse rooted at a subfolder, creating the folder if needed."""
        self._at(name).make_folder()
        return type(self)(self.spark, f"{self.root}/{name}")

    def has(self, table: str) -> bool:
        """Return whether the table exists."""
        return bool(self._latest(table).folder)

    def batches(self, table: str) -> list[str]:
        """Return the names of the batches applied since the table was last replaced, oldest first."""
        return list(self._latest(table).batches)

    def as_of(self, table: str) -> date | None:
        """Return the table's as-of date. Incremental writes preserve it unless they specify a new one."""
        iso_date = self._latest(table).as_of
        return date.fromisoformat(iso_date) if iso_date else None

    def read(
        self,
        table: str,
        default_schema: str | None = None,
        *,
        near: DataFrame | None = None,
        bookkeeping: bool = False,
    ) -> DataFrame:
        """Read the table, optionally pruned to the partitions that the rows in ``near`` map to.

        A missing table raises ``FileNotFoundError``, or reads as empty if ``default_schema`` is given.
        """
        version = self._latest(table)
        if not version.folder:
            if default_schema is None:
                raise FileNotFoundError(f"no table {table} in {self.root}")
            return create_local_df(self.spark, [], default_schema)
        df = self._scan(table, version, version.folders(near))
        return (
            df
            if bookkeeping
            else df.drop(*(name for name in df.columns if name.startswith("_")))
        )

    def read_together(self, tables: Sequence[str]) -> dict[str, DataFrame]:
        """Read a consistent snapshot of several tables."""
        while True:
            versions = list(map(self._latest, tables))
            snapshot = {table: self.read(table) for table in tables}
            if versions == list(map(self._latest, tables)):
                return snapshot

    def replace(
        self,
        table: str,
        rows: DataFrame,
        *batches: str,
        as_of: date | None = None,
        layout: str | None = None,
        partition_by: Sequence[str] = (),
        verify: Callable[[], None] | None = None,
    ) -> DataFrame:
        """Overwrite the table with ``rows``, partitioned by ``layout`` or ``partition_by``, and read it back.

        ``verify`` runs after the files are written but before the commit; if it raises, the table is unchanged.
        """
        self._write(
            table,
            rows,
            _next_version(_Version(layout=layout), batches, as_of),
            partition_by,
            verify,
        )
        return self.read(table)

    def rewrite(self, table: str, transform: Callable[[DataFrame], DataFrame]) -> None:
        """Rewrite the table with ``transform`` applied, preserving its as-of date, layout and applied batches."""
        version = self._latest(table)
        self._write(
            table,
            transform(self._scan(table, version, version.folders())),
            version._replace(parts={}),
        )

    def append(
        self,
        table: str,
        rows: DataFrame,
        *batches: str,
        as_of: date | None = None,
        order_by: Sequence[str] = (),
    ) -> None:
        """Append rows. With ``order_by``, files are sorted and use small Parquet pages for efficient range scans."""
        version = self._latest(table)
        if not _has_applied(version, batches):
            candidates = (
                folder
                for paths in version.parts.values()
                if len(paths) % MAX_FOLDERS == 0
                for folder in paths
            )
            if to_compact := [
                folder
                for folder in candidates
                if self._at(table, folder).size() < BUCKET_BYTES
            ]:
                rows = union_all(
                    [rows, self._scan(table, version, to_compact, rows.sparkSession)]
                )
            rows, options = (
                (rows.sortWithinPartitions(*order_by), _SMALL_PAGE_OPTIONS)
                if order_by
                else (rows, {})
            )
            self._write(
                table,
                rows,
                _next_version(version, batches, as_of, to_compact),
                **options,
            )

    def upsert(
        self,
        table: str,
        rows: DataFrame,
        key: Sequence[str],
        *batches: str,
        layout: str | None = None,
    ) -> None:
        """Upsert ``rows``, replacing all existing rows with the same key under null-safe equality.

        Only the affected partitions are rewritten, and existing rows are not shuffled. ``layout`` must depend only on
        the key. If it is omitted, the table is bucketed by the key.
        """
        if _has_applied(self._latest(table), batches):
            return
        if not layout:
            self.bucket(table, key)
        version = self._latest(table)
        with scratch_scope():
            rows = materialize(rows, self.spark)
            keys = KeySet.of(rows, key)
            if layout in (None, version.layout):
                affected_folders = version.folders(near=rows) if keys.size else []
            else:
                affected_folders = version.folders()
            unchanged_dfs = (
                [keys.reject(self._scan(table, version, affected_folders))]
                if version.folder
                else []
            )
            if version.layout and not layout:
                rows = rows.repartition(F.expr(version.layout))
            new_version = _next_version(
                version, batches, None, affected_folders
            )._replace(layout=layout or version.layout)
            self._write(table, union_all([*unchanged_dfs, rows]), new_version)

    def bucket(self, table: str, key: Sequence[str]) -> None:
        """Hash-partition the table by ``key`` whenever its buckets exceed twice the target size, to keep lookups cheap."""
        version = self._latest(table)
        sample = list(version.parts.values())[:8]
        avg_part_bytes = sum(
            self._at(table, folder).size() for folder in chain.from_iterable(sample)
        ) / (len(sample) or 1)
        if avg_part_bytes > 2 * BUCKET_BYTES:
            num_buckets = int(avg_part_bytes * len(version.parts) / BUCKET_BYTES)
            layout = f"pmod(xxhash64('bucket', {', '.join(key)}), {num_buckets})"
            df = self._scan(table, version, version.folders()).repartition(
                F.expr(layout)
            )
            self._write(table, df, version._replace(layout=layout, parts={}))

    @contextmanager
    def together(self, name: str | None = None) -> Iterator[None]:
        """Run the block as a transaction whose writes become visible to other readers atomically on success.

        A transaction with a ``name`` is resumable: when rerun after an interruption, it sees its uncommitted writes.
        """
        if self._pending:
            yield
            return
        commits = self._at(_COMMITS_FOLDER)
        self._pending = (
            f"{name}-{len(commits.find(f'{name}-*[0-9]'))}"
            if name
            else uuid.uuid4().hex
        )
        try:
            yield
            self._at(_COMMITS_FOLDER, self._pending).publish_text("")
        finally:
            self._pending = None

    def superseded(self, table: str) -> list[str]:
        """List superseded and uncommitted folders. They are safe to delete once no reader or writer is using them."""
        return [
            f"{self.root}/{table}/{folder}"
            for folder in self._unlisted(table, [self._latest(table)])
        ]

    def reclaim(self, table: str) -> int:
        """Delete the superseded folders written by this instance and return the number of bytes freed."""
        return self._remove_unlisted(
            table, [self._latest(table), *islice(self._versions(table, None), 1)]
        )

    def _write(
        self,
        table: str,
        rows: DataFrame,
        version: _Version,
        partition_by: Sequence[str] = (),
        verify: Callable[[], None] | None = None,
        **options: int,
    ) -> None:
        """Write ``rows`` to a new folder and commit a manifest that adds it to the partitions in ``version``."""
        version_folders = self._numbered(table)
        name = f"{max(map(int, version_folders), default=0) + 1:06d}"
        folder = ManagedFolder(self.spark, f"{self.root}/{table}/{name}")
        schema = rows.schema.jsonValue()
        if version.layout:
            enable_concurrent_writers(rows.sparkSession)
            rows = rows.withColumn("part", _partition_column(version.layout))
            partition_by = ["part"]
        try:
            rows.write.options(**options).mode("append").partitionBy(
                *partition_by
            ).parquet(folder.path)
            if verify:
                verify()
        except Exception:
            folder.remove()
            raise
        self._own[table, name] = folder
        new_parts = (
            {part: f"{name}/{part}" for part in folder.names("part=*")}
            if version.layout
            else {"": name}
        )
        parts = version.parts | {
            part: [*version.parts.get(part, []), path]
            for part, path in new_parts.items()
        }
        version = version._replace(
            folder=name, schema=schema, parts=parts, awaits=self._pending
        )
        self._at(table, name, MANIFEST).publish_text(json.dumps(version._asdict()))
        if len(version_folders) > 1:
            # Retain the previous version for readers that are still using it.
            retained_versions = (
                islice(self._versions(table, transaction_id), 2)
                for transaction_id in {self._pending, None}
            )
            self._remove_unlisted(table, list(chain.from_iterable(retained_versions)))

    def _at(self, *segments: str) -> Location:
        return Location(self.spark, "/".join([self.root, *segments]))

    def _numbered(self, table: str) -> list[str]:
        return sorted(
            filter(str.isdigit, self._at(table).names("[0-9]?????*")), key=int
        )

    def _versions(self, table: str, transaction_id: str | None) -> Iterator[_Version]:
        """Yield committed versions and those pending in the given transaction, latest first."""
        for name in reversed(self._numbered(table)):
            manifest = self._at(table, name, MANIFEST)
            if manifest.exists():
                version = _Version(**json.loads(manifest.read_text()))
                if (
                    version.awaits in (None, transaction_id)
                    or self._at(_COMMITS_FOLDER, version.awaits).exists()
                ):
                    yield version

    def _latest(self, table: str) -> _Version:
        return next(self._versions(table, self._pending), _Version())

    def _scan(
        self,
        table: str,
        version: _Version,
        folders: Sequence[str],
        spark: SparkSession | None = None,
    ) -> DataFrame:
        schema = StructType.fromJson(version.schema)
        paths = (f"{self.root}/{table}/{folder}" for folder in folders)
        return (
            (spark or self.spark)
            .read.schema(schema)
            .parquet(*paths)
            .select(*schema.names)
        )

    def _unlisted(self, table: str, versions: Sequence[_Version]) -> Iterator[str]:
        referenced = {folder for version in versions for folder in version.folders()}
        in_use = {folder.partition("/")[0] for folder in referenced} | {
            version.folder for version in versions
        }
        for name in self._numbered(table):
            if name in in_use:
                parts = self._at(table, name).names("part=*")
                yield from (
                    f"{name}/{part}"
                    for part in parts
                    if f"{name}/{part}" not in referenced
                )
            else:
                yield name

    def _remove_unlisted(self, table: str, versions: Sequence[_Version]) -> int:
        freed_bytes = 0
        for path in list(self._unlisted(table, versions)):
            name, _, part = path.partition("/")
            if owned_folder := self._own.get((table, name)):
                freed_bytes += self._at(table, path).size()
                owned_folder.remove(part)
                if not part:
                    del self._own[table, name]
        return freed_bytes


def _has_applied(version: _Version, batches: Sequence[str]) -> bool:
    return bool(batches) and set(batches) <= set(version.batches)


def _next_version(
    version: _Version,
    batches: Sequence[str],
    as_of: date | None,
    dropped_folders: Sequence[str] = (),
) -> _Version:
    dropped = set(dropped_folders)
    parts = {
        part: [folder for folder in paths if folder not in dropped]
        for part, paths in version.parts.items()
    }
    return version._replace(
        as_of=as_of.isoformat() if as_of else version.as_of,
        batches=[*version.batches, *batches][-MAX_BATCH_NAMES:],
        parts={part: paths for part, paths in parts.items() if paths},
    )


def _partition_column(layout: str) -> Column:
    return F.expr(f"coalesce({layout}, -1)")
