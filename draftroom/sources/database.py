"""Parallel JDBC reads and writes of SQL database tables."""

import itertools
import logging
import math
import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial
from typing import Any
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftroom.operators.cleaning import non_finite_to_null
from draftroom.session import run_concurrently, map_concurrently, is_local_mode
from draftroom.sources.store import AlreadyStoredError
from draftroom.sources.table_parts import comparable, even_parts
from draftroom.workspace import Materializer, scratch_tables

log = logging.getLogger(__name__)

URL_SETTING = "spark.draftroom.jdbc.url"
CREDENTIAL_SETTINGS = {
    "user": "spark.draftroom.jdbc.user",
    "password": "spark.draftroom.jdbc.password",
}

_MAX_LOAD_ATTEMPTS = 3
_ROWS_PER_TRANSACTION = 500_000
_MIN_ROWS_PER_WRITER = 5_000

# Staging table column that records the ID of each loaded partition.
_PARTITION_LOG_TABLE = "draftroom_part"

# Approximate number of rows sampled per connection to choose partition boundaries.
_SAMPLE_SIZE = 1_000


@dataclass(frozen=True)
class Database:
    """A database's JDBC URL, credentials and per-job connection limit."""

    spark: SparkSession
    url: str
    credentials: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def from_settings(cls, spark: SparkSession) -> "Database":
        """Create a `Database` from the Spark session's configuration.

        A local session with no configured URL gets a new in-memory Derby database, which is visible
        only to its own process.
        """
        url = spark.conf.get(URL_SETTING, None)
        if url:
            credentials = {
                name: spark.conf.get(setting, None)
                for name, setting in CREDENTIAL_SETTINGS.items()
            }
            return cls(
                spark,
                url,
                {name: value for name, value in credentials.items() if value},
            )
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {URL_SETTING} to a database that every executor can reach"
            )
        log.warning(
            "%s is not set, so the database ends with this process", URL_SETTING
        )
        # Derby would otherwise leave a log file in the working directory.
        spark._jvm.System.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        return cls(spark, f"jdbc:derby:memory:draftroom_{uuid.uuid4().hex};create=true")

    def has_table(self, table: str) -> bool:
        return self._stored_name(table) is not None

    def write(self, rows: DataFrame, table: str, *, replace: bool = False) -> None:
        """Write a single table. See `write_all`."""
        self.write_all({table: rows}, replace=replace)

    def write_all(
        self, tables: Mapping[str, DataFrame], *, replace: bool = False
    ) -> None:
        """Write every row exactly once. Fails if a table already exists, unless `replace` is set.

        NaN and infinities, which many databases reject, become null. Rows are loaded into staging
        tables that are all swapped in by one transaction, so a failed write changes nothing.
        """
        for table in tables:
            _validate_identifier(table)
        existing = list(filter(self.has_table, tables))
        if existing and not replace:
            raise AlreadyStoredError(
                f"the database already has a table named {', '.join(existing)}"
            )
        staging_tables = {table: f"staging_{uuid.uuid4().hex[:16]}" for table in tables}
        try:
            with scratch_tables() as materialize:
                partitioned_dfs = map_concurrently(
                    self.spark, partial(self._in_parts, materialize), tables.values()
                )
                for df, staging in zip(partitioned_dfs, staging_tables.values()):
                    self._load(df, staging)
            self._execute(
                *(f"DROP TABLE {table}" for table in existing),
                *(
                    self._renaming(staging, table)
                    for table, staging in staging_tables.items()
                ),
            )
        finally:
            self._execute(
                *(
                    f"DROP TABLE {s}"
                    for s in staging_tables.values()
                    if self.has_table(s)
                )
            )

    def read(self, table: str, split_by: str | None = None) -> DataFrame:
        """Read a table in evenly sized partitions, one per connection.

        Partitions on `split_by` if given, otherwise on any numeric, string or temporal columns,
        preferring indexed ones. Filters and projections are pushed down to the database.
        """
        _validate_identifier(table)
        if not self.has_table(table):
            raise LookupError(f"the database has no table named {table}")
        dtypes = dict(self._select(table).dtypes)
        if split_by:
            columns = [name for name in dtypes if name.lower() == split_by.lower()]
        else:
            indexed = self._indexed_columns(table)
            columns = sorted(
                dtypes, key=lambda name: (name not in indexed, dtypes[name] == "string")
            )
        keys = [
            key
            for name in columns
            if (key := comparable(self._quoted(name), dtypes[name]))
        ]
        if split_by and not keys:
            raise ValueError(f"{table} has no comparable column named {split_by}")
        return self._select(
            table, even_parts(keys, partial(self._sample, table), self.connections)
        )

    def count(self, table: str) -> int:
        """Return the row count, computed by the database."""
        _validate_identifier(table)
        return self._numbers(f"SELECT COUNT(*) FROM {table}")[0]

    def _in_parts(self, keep: Materializer, rows: DataFrame) -> DataFrame:
        """Materialize `rows` as one file per partition, so that retries load the same rows."""
        cleaned_df = keep(non_finite_to_null(rows))
        row_count = cleaned_df.count()
        num_writers = min(self.connections, 1 + row_count // _MIN_ROWS_PER_WRITER)
        return keep(
            cleaned_df.repartition(
                max(num_writers, math.ceil(row_count / _ROWS_PER_TRANSACTION))
            )
        )

    def _load(self, df: DataFrame, staging: str) -> None:
        """Load each input file of `df` in a single-task job, and therefore in one transaction.

        A task may fail after committing, and Spark then retries it. To keep loads idempotent, each
        partition's first row records the partition ID in a marker column, committed with the data.
        A unique constraint on that column rejects a duplicate attempt at its first row. A partition
        whose job failed is retried only if its ID has not been committed.
        """
        marker_col = self._quoted(_PARTITION_LOG_TABLE)
        files = df.inputFiles()
        self._insert(
            df.limit(0).withColumn(_PARTITION_LOG_TABLE, F.lit(None).cast("int")),
            staging,
        )
        self._execute(f"ALTER TABLE {staging} ADD UNIQUE ({marker_col})")

        def load_partition(partition: int) -> Exception | None:
            rows = self.spark.read.schema(df.schema).parquet(unquote(files[partition]))
            marker = F.when(F.col("_metadata.row_index") == 0, partition)
            try:
                self._insert(
                    rows.withColumn(_PARTITION_LOG_TABLE, marker).coalesce(1), staging
                )
            except (PySparkException, Py4JJavaError) as error:
                return error
            return None

        pending = range(len(files))
        for _ in range(_MAX_LOAD_ATTEMPTS):
            jobs = (partial(load_partition, partition) for partition in pending)
            errors = dict(
                zip(
                    pending,
                    run_concurrently(self.spark, *jobs, at_once=self.connections),
                )
            )
            committed = set(
                self._numbers(
                    f"SELECT {marker_col} FROM {staging} WHERE {marker_col} >= 0"
                )
            )
            pending = [
                partition
                for partition, error in errors.items()
                if error and partition not in committed
            ]
            if not pending:
                self._execute(f"ALTER TABLE {staging} DROP COLUMN {marker_col}")
                return
        raise errors[pending[0]]

    def _insert(self, rows: DataFrame, table: str) -> None:
        writer = rows.write.options(batchsize=5_000, isolationLevel="READ_COMMITTED")
        writer.jdbc(self.url, table, "append", dict(self.credentials))

    def _select(self, source: str, predicates: list[str] | None = None) -> DataFrame:
        credentials = dict(self.credentials)
        return self.spark.read.jdbc(
            self.url, source, predicates=predicates, properties=credentials
        )

    def _sample(self, table: str, keys: Sequence[str]) -> list[tuple]:
        """Sample `keys` from every n-th row, using a single scan in the database."""
        sample_size = _SAMPLE_SIZE * self.connections
        # A stride with a small prime factor could align with a periodic pattern in the rows.
        strides = itertools.count(max(1, self.count(table) // sample_size))
        stride = next(n for n in strides if math.gcd(n, 2 * 3 * 5 * 7) == 1)
        select_list = ", ".join(
            f"{key} AS key_{index}" for index, key in enumerate(keys)
        )
        numbered_query = (
            f"SELECT {select_list}, ROW_NUMBER() OVER () AS place FROM {table}"
        )
        sample_query = f"(SELECT * FROM ({numbered_query}) numbered WHERE MOD(place, {stride}) = 0) picked"
        return self._select(sample_query).take(2 * sample_size)

    def _indexed_columns(self, table: str) -> set[str]:
        """Return the leading index columns, which allow reading a partition without a full scan."""
        with self._transaction() as connection:
            table_id = (
                connection.getCatalog(),
                connection.getSchema(),
                self._stored_name(table),
            )
            index_info = connection.getMetaData().getIndexInfo(*table_id, False, True)
            columns = set()
            while index_info.next():
                if index_info.getInt("ORDINAL_POSITION") == 1:
                    columns.add(index_info.getString("COLUMN_NAME"))
            return columns

    def _stored_name(self, table: str) -> str | None:
        """Return the table name as cased in the catalog, or None if the table does not exist."""
        with self._transaction() as connection:
            tables = connection.getMetaData().getTables(
                connection.getCatalog(), connection.getSchema(), "%", None
            )
            while tables.next():
                if (name := tables.getString("TABLE_NAME")).lower() == table.lower():
                    return name
        return None

    def _quoted(self, column: str) -> str:
        dialects = getattr(self.spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects")
        return dialects.get(self.url).quoteIdentifier(column)

    def _renaming(self, old_name: str, new_name: str) -> str:
        if self.url.startswith("jdbc:derby:"):
            return f"RENAME TABLE {old_name} TO {new_name}"
        return f"ALTER TABLE {old_name} RENAME TO {new_name}"

    def _numbers(self, query: str) -> list[int]:
        with self._transaction() as connection:
            result_set = connection.createStatement().executeQuery(query)
            values = []
            while result_set.next():
                values.append(result_set.getLong(1))
            return values

    def _execute(self, *statements: str) -> None:
        with self._transaction() as connection:
            for statement in statements:
                connection.createStatement().executeUpdate(statement)
            connection.commit()

    @contextmanager
    def _transaction(self) -> Iterator[Any]:
        """Yield a JDBC connection, rolling back any uncommitted work on exit."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.credentials.items():
            properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        connection.setAutoCommit(False)
        try:
            yield connection
        finally:
            connection.rollback()
            connection.close()


def _validate_identifier(name: str) -> None:
    if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name):
        raise ValueError(f"{name!r} is not a plain SQL name")
