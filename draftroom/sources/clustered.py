"""Stored tables that use Spark bucketing to merge new rows without shuffling existing ones.

Each file holds one hash partition of the keys. A join or aggregation on those keys therefore
shuffles only the new rows, and its output is already partitioned for writing the next version.
"""

import json
import uuid
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from draftroom.functions.wide import join_column_exprs
from draftroom.operators.reshape import union_by_name
from draftroom.sources.locations import Location
from draftroom.sources.store import StoredTable


class ClusteredTable(StoredTable):
    """A table bucketed by `keys`, with about one row per key. Readable as a plain `StoredTable`.

    Args:
        partitions: Number of files per version, which is also the number of merge tasks. Defaults
            to the table's current count, or to `spark.sql.shuffle.partitions` for a new table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        *,
        partitions: int | None = None,
        keep_versions: int | None = None,
    ):
        super().__init__(spark, path, keep_versions=keep_versions)
        self._keys = list(keys)
        self._wanted_partitions = partitions

    @cached_property
    def partitions(self) -> int:
        commit = self._last_commit()
        stored_partitions = commit and self._stored_partitions(commit.layers[0])
        shuffle_partitions = int(self._spark.conf.get("spark.sql.shuffle.partitions"))
        return self._wanted_partitions or stored_partitions or shuffle_partitions

    def aligned(self, df: DataFrame) -> DataFrame:
        """Repartition `df` to match the table. Spark skips the shuffle if it already matches."""
        return df.repartition(self.partitions, *self._keys)

    def _save(self, df: DataFrame, layer: str, partition_by: Sequence[str]) -> None:
        if partition_by:
            raise ValueError("a clustered table has no partition folders")
        writer = (
            self.aligned(df)
            .write.bucketBy(self.partitions, *self._keys)
            .sortBy(*self._keys)
        )
        with self._table_name() as name:
            writer.saveAsTable(name, format="parquet", path=self._folder(layer).uri())
        layout = {"keys": self._keys, "partitions": self.partitions}
        self._layout(layer).publish_text(json.dumps(layout))

    def _scan(
        self, layers: Sequence[str], schema: StructType, buckets: Collection[int] | None
    ) -> DataFrame:
        return union_by_name(*(self._scan_layer(layer, schema) for layer in layers))

    def _scan_layer(self, layer: str, schema: StructType) -> DataFrame:
        partitions = self._stored_partitions(layer)
        if partitions is None:
            return super()._scan([layer], schema)
        with self._table_name() as name:
            self._spark.sql(
                f"CREATE TABLE {name} ({schema.toNullable().toDDL()}) USING parquet "
                f"CLUSTERED BY ({join_column_exprs(self._keys)}) SORTED BY ({join_column_exprs(self._keys)}) "
                f"INTO {partitions} BUCKETS LOCATION :folder",
                {"folder": self._folder(layer).uri()},
            )
            return self._spark.table(name)

    def _stored_partitions(self, layer: str) -> int | None:
        """Return the layer's bucket count, or None if it is not bucketed by this table's keys.

        Layers without matching bucketing are read as plain Parquet.
        """
        layout_file = self._layout(layer)
        layout = json.loads(layout_file.read_text()) if layout_file.exists() else {}
        return layout["partitions"] if layout.get("keys") == self._keys else None

    def _layout(self, layer: str) -> Location:
        return Location(self._spark, f"{self.path}/{layer}/_layout.json")

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary catalog table name and drop the table on exit.

        Spark supports bucketing only through the catalog, but needs the entry only briefly. The
        table is external, so dropping it preserves the data files.
        """
        name = f"draftroom_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {name}")
