"""Versioned Parquet tables that stay readable during overwrites and upserts.

Spark's overwrite mode deletes a table before writing the new one, so an interrupted job loses the
data, and a job cannot overwrite a table that it reads. Here every write goes to a new Parquet
directory (a layer), and a small commit file then lists the layers that make up the table. Only one
application may write to a table at a time.
"""

import threading
import uuid
from collections import deque
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from draftroom.operators.dedup import keep_last
from draftroom.operators.reshape import union_by_name
from draftroom.sources.buckets import (
    BUCKET_COLUMN,
    partition_by_bucket,
    filter_by_buckets,
)
from draftroom.sources.locations import Location
from draftroom.sources.versions import CommitLog

_DELETED_COLUMN = "_deleted"
_LAYER_COLUMN = "_layer"
_LAYER_PREFIX = "rows-"

# Skip compaction up to this many layers, as their read overhead is negligible.
_UNMERGED_LAYERS = 8


@dataclass(frozen=True)
class _ScanFilter:
    """Restricts a scan to `buckets` and the row filter `narrow`. Defaults to a full scan."""

    buckets: Collection[int] | None = None
    narrow: Callable[[DataFrame], DataFrame] | None = None


class AlreadyStoredError(Exception):
    """Raised when a write would overwrite or duplicate existing data."""


@dataclass(frozen=True)
class _Commit:
    """A table version. Layers after the first hold upserts if `keys` is set, otherwise appends."""

    schema: dict
    layers: list[str] = field(default_factory=list)
    keys: list[str] = field(default_factory=list)
    marks: list[int] = field(default_factory=list)
    partitioned: bool = False
    last_batch: int | None = None

    def adding(
        self, layer: str, partition_by: Sequence[str] = (), marks: Sequence[int] = ()
    ) -> "_Commit":
        return replace(
            self,
            layers=[*self.layers, layer],
            marks=sorted({*self.marks, *marks}),
            partitioned=self.partitioned or bool(partition_by),
        )


class StoredTable:
    """A versioned table at `path`. Every write returns the new snapshot, read back from storage.

    A write may include progress markers (`marks`), such as the seasons it adds. They are committed
    atomically with the rows, so a restarted job can tell exactly what has been loaded.

    Args:
        bucket_by: Column to hash-bucket rows by, so that `read` can skip most of the data.
        keep_versions: Number of recent versions to retain. If set, layers written by this instance
            are deleted once no retained version references them. Other layers are never deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        bucket_by: str | None = None,
        keep_versions: int | None = None,
    ):
        if keep_versions is not None and keep_versions < 1:
            raise ValueError("at least the current version must be kept")
        self._spark, self._bucket_by = spark, bucket_by
        self._committing = threading.Lock()
        self.path = path.rstrip("/")
        self._log = CommitLog(spark, self.path)
        self._kept = deque(maxlen=keep_versions) if keep_versions else None
        self._own_layers: set[str] = set()

    def exists(self) -> bool:
        return self._last_commit() is not None

    def marks(self) -> list[int]:
        commit = self._last_commit()
        return commit.marks if commit else []

    def read(
        self,
        buckets: Collection[int] | None = None,
        row_filter: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Read the latest snapshot, optionally limited to `buckets`. Later writes do not affect it.

        Args:
            row_filter: Applied before the shuffle that merges upserts. Must use only `bucket_by`.
        """
        commit = self._last_commit()
        if commit is None:
            raise FileNotFoundError(f"no table is stored at {self.path}")
        return self._rows(commit, _ScanFilter(buckets, row_filter))

    def obsolete_folders(self) -> list[str]:
        """List directories left by old versions and failed writes, for a cleanup job to delete.

        Call only when no write is in progress: an uncommitted write looks like a failed one.
        """
        commit = self._last_commit()
        unreferenced = set(Location(self._spark, self.path).children()) - set(
            commit.layers if commit else ()
        )
        return [
            f"{self.path}/{name}"
            for name in sorted(unreferenced)
            if name.startswith(_LAYER_PREFIX)
        ]

    def create(self, rows: DataFrame) -> DataFrame:
        """Create the table from `rows`. Fails without changing anything if it already exists."""
        if self.exists():
            raise AlreadyStoredError(f"a table is already stored at {self.path}")
        return self.replace(rows)

    def replace(
        self,
        rows: DataFrame,
        *,
        partition_by: Sequence[str] = (),
        marks: Sequence[int] = (),
    ) -> DataFrame:
        """Overwrite the table with `rows`, which may be derived from the table itself."""
        layer = self._write_layer(rows, partition_by)
        return self._publish(
            _Commit(rows.schema.jsonValue()).adding(layer, partition_by, marks)
        )

    def append(
        self,
        rows: DataFrame,
        *,
        partition_by: Sequence[str] = (),
        marks: Sequence[int] = (),
        batch: int | None = None,
    ) -> DataFrame:
        """Append `rows`. Multiple threads may append concurrently through the same instance.

        Args:
            batch: Monotonically increasing streaming batch ID. Replayed batches are skipped.
        """
        commit = self._last_commit() if batch is not None else None
        if commit and commit.last_batch is not None and batch <= commit.last_batch:
            return self._rows(commit)
        layer = self._write_layer(rows, partition_by)
        with self._committing:
            commit = self._last_commit() or _Commit(rows.schema.jsonValue())
            self._require_same_shape(commit, rows, keys=[])
            commit = replace(
                commit,
                keys=[],
                last_batch=commit.last_batch if batch is None else batch,
            )
            return self._publish(commit.adding(layer, partition_by, marks))

    def upsert(
        self, rows: DataFrame, keys: Sequence[str], *, deletes: DataFrame | None = None
    ) -> DataFrame:
        """Insert or update `rows` by unique, non-null `keys`, and delete the keys in `deletes`.

        Only the changes are written. The operation is idempotent.
        """
        commit = self._last_commit()
        if commit is None:
            return self.replace(rows)
        self._require_same_shape(commit, rows, list(keys))
        changes = rows.withColumn(_DELETED_COLUMN, F.lit(False))
        if deletes is not None:
            key_cols = dict.fromkeys(filter(None, [*keys, self._bucket_by]))
            changes = union_by_name(
                changes, deletes.select(*key_cols, F.lit(True).alias(_DELETED_COLUMN))
            )
        return self._publish(
            replace(commit, keys=list(keys)).adding(self._write_layer(changes))
        )

    def _compacted(self, commit: _Commit) -> _Commit:
        """Compact layers, starting at the first that is no larger than all later ones combined.

        Each row is therefore rewritten a logarithmic number of times, and the full table is
        rewritten only once the accumulated changes reach its size in bytes.
        """
        if len(commit.layers) <= _UNMERGED_LAYERS or commit.partitioned:
            return commit
        sizes = [self._folder(layer).size() for layer in commit.layers]
        candidates = (
            i for i, size in enumerate(sizes[:-1]) if size <= sum(sizes[i + 1 :])
        )
        start = next(candidates, None)
        if start is None:
            return commit
        to_compact = replace(commit, layers=commit.layers[start:])
        merged = (
            self._changes(to_compact)
            if commit.keys and start
            else self._rows(to_compact)
        )
        return replace(
            commit, layers=[*commit.layers[:start], self._write_layer(merged)]
        )

    def _rows(
        self, commit: _Commit, scan_filter: _ScanFilter = _ScanFilter()
    ) -> DataFrame:
        schema = StructType.fromJson(commit.schema).toNullable()
        if not commit.keys or len(commit.layers) == 1:
            # Partition discovery supports only one root path per scan.
            roots = (
                [[layer] for layer in commit.layers]
                if commit.partitioned
                else [commit.layers]
            )
            return union_by_name(
                *(self._scan(root, schema, scan_filter) for root in roots)
            ).to(schema)
        changes = self._changes(replace(commit, layers=commit.layers[1:]), scan_filter)
        base = self._scan(commit.layers[:1], schema, scan_filter)
        unchanged = base.join(changes, commit.keys, "left_anti")
        return union_by_name(unchanged, changes.filter(~F.col(_DELETED_COLUMN))).to(
            schema
        )

    def _changes(
        self, commit: _Commit, scan_filter: _ScanFilter = _ScanFilter()
    ) -> DataFrame:
        """Return the latest change for each key across upsert layers, including tombstones."""
        schema = StructType.fromJson(commit.schema).add(_DELETED_COLUMN, "boolean")
        layer_dfs = (
            self._scan([layer], schema, scan_filter).withColumn(
                _LAYER_COLUMN, F.lit(index)
            )
            for index, layer in enumerate(commit.layers)
        )
        return keep_last(union_by_name(*layer_dfs), commit.keys, [_LAYER_COLUMN]).drop(
            _LAYER_COLUMN
        )

    def _scan(
        self,
        layers: Sequence[str],
        schema: StructType,
        scan_filter: _ScanFilter = _ScanFilter(),
    ) -> DataFrame:
        paths = [f"{self.path}/{layer}" for layer in layers]
        if scan_filter.buckets is None:
            rows = self._spark.read.schema(schema).parquet(*paths)
        else:
            reader = self._spark.read.schema(
                StructType(list(schema)).add(BUCKET_COLUMN, "integer")
            )
            rows = filter_by_buckets(reader.parquet(*paths), scan_filter.buckets)
        return scan_filter.narrow(rows) if scan_filter.narrow else rows

    def _require_same_shape(
        self, last: _Commit, rows: DataFrame, keys: list[str]
    ) -> None:
        schema = StructType.fromJson(last.schema)
        stored_dtypes = {
            (column.name, column.dataType.simpleString()) for column in schema
        }
        mismatched_cols = sorted({name for name, _ in stored_dtypes ^ set(rows.dtypes)})
        if mismatched_cols:
            raise ValueError(
                f"the rows differ from {self.path} in: {', '.join(mismatched_cols)}"
            )
        if len(last.layers) > 1 and last.keys != keys:
            raise ValueError(
                f"{self.path} is merged by the keys {last.keys}, not {keys}"
            )

    def _write_layer(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> str:
        layer = _LAYER_PREFIX + uuid.uuid4().hex
        self._save(rows, layer, partition_by)
        self._own_layers.add(layer)
        return layer

    def _save(self, rows: DataFrame, layer: str, partition_by: Sequence[str]) -> None:
        output_df = (
            partition_by_bucket(rows, self._bucket_by) if self._bucket_by else rows
        )
        output_df.write.partitionBy(*partition_by).parquet(f"{self.path}/{layer}")

    def _publish(self, pending_commit: _Commit) -> DataFrame:
        commit = self._compacted(pending_commit)
        self._log.add(asdict(commit))
        if self._kept is not None:
            previously_referenced = set(pending_commit.layers).union(*self._kept)
            self._kept.append(commit.layers)
            for layer in (
                previously_referenced.difference(*self._kept) & self._own_layers
            ):
                expired = self._folder(layer)
                expired.file_system.delete(expired.hadoop_path, True)
                self._own_layers.remove(layer)
        return self._rows(commit)

    def _folder(self, layer: str) -> Location:
        return Location(self._spark, f"{self.path}/{layer}")

    def _last_commit(self) -> _Commit | None:
        log_entry = self._log.last()
        return _Commit(**log_entry) if log_entry else None


def store(rows: DataFrame, target: str, name: str) -> DataFrame:
    """Overwrite the table `name` in the directory `target` with `rows` and read it back."""
    return StoredTable(rows.sparkSession, f"{target}/{name}").replace(rows)
