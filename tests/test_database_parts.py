"""Tests for evenly partitioned database reads and idempotent database writes."""

from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from draftroom.plans.careers import CareerSources
from draftroom.sources import database
from draftroom.sources.database import Database
from draftroom.sources.tables import read_table
from tests.support import inject_failure, collect_sorted_rows


@pytest.fixture
def db(spark):
    return Database.from_settings(spark)


def partition_sizes(df):
    return [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]


def table_names(db):
    return collect_sorted_rows(
        db._select("SYS.SYSTABLES").filter("TABLETYPE = 'T'"), "TABLENAME"
    )


@pytest.mark.parametrize(
    "columns",
    [
        ["bigint(exp(id / 100)) * 1000 + id AS skewed"],
        ["concat('http://example.invalid/players/', md5(string(id))) AS url"],
        ["concat('O', chr(39), md5(string(id))) AS surname"],
        ["concat('C:', chr(92), id) AS path", "md5(string(id)) AS digest"],
        ["concat_ws(chr(92), 'C:', 'scouting', 'reports', id) AS lone_path"],
        ["concat(repeat('/section', 130), md5(string(id))) AS long_start"],
        ["concat(repeat('🙂', 100), id) AS wide_start"],
        ["concat(IF(id % 3 = 0, repeat('m', 300), ''), md5(string(id))) AS hot_start"],
        ["concat(id % 2, chr(9), repeat('x', int(id % 2) * 40), id) AS two_starts"],
        ["date_add(DATE '2005-01-01', int(id)) AS day"],
        ["timestamp_millis(id * 1001) AS moment"],
        ["CAST(id / 7000 AS decimal(12, 9)) AS exact"],
        ["float(id / 7) AS rounded"],
        [
            "IF(id % 3 = 0, 0D, IF(id % 3 = 1, NULL, sin(id))) AS hot",
            "string(id) AS `odd name`",
        ],
    ],
    ids=lambda columns: columns[0].split()[-1],
)
def test_read_returns_all_rows_in_even_partitions_for_comparable_types(
    spark, db, columns
):
    source_df = spark.range(3000).selectExpr(*columns)
    db.write(source_df, "parted")
    result_df = db.read("parted")
    assert collect_sorted_rows(result_df) == collect_sorted_rows(source_df)
    assert (
        len(sizes := partition_sizes(result_df)) == 8 and max(sizes) < 1.15 * 3000 / 8
    )


@pytest.mark.parametrize("text", ["md5(string(id))", "'all the same'"])
def test_random_or_constant_strings_are_sampled_once(spark, db, monkeypatch, text):
    db.write(spark.range(900).selectExpr(f"{text} AS text"), "notes")
    sample, calls = Database._sample, []
    monkeypatch.setattr(
        Database, "_sample", lambda *args: calls.append(args) or sample(*args)
    )
    assert (db.read("notes").count(), len(calls)) == (900, 1)


def test_read_preserves_rows_with_sql_special_characters(spark, db):
    # These values are crafted to break out of a SQL string literal.
    values = F.lit(
        ["a' OR 'x' = 'x", "b\\", "c  ", "c", "", "{d", "🙂" * 100, "￮", None]
    )
    df = spark.range(900).select(values[(F.col("id") % 9).cast("int")].alias("text"))
    db.write(df, "notes")
    assert (
        collect_sorted_rows(db.read("notes")) == collect_sorted_rows(df)
        and len(partition_sizes(db.read("notes"))) > 3
    )
    with pytest.raises(ValueError, match="no comparable column named typo"):
        db.read("notes", "typo")


def test_sampled_bounds_partition_college_stats_evenly(spark, db, training_dir):
    stats_df = read_table(spark, training_dir, "college_stats").filter(
        "NOT isnan(value)"
    )
    db.write(stats_df, "college_stats")
    result_df = db.read("college_stats")
    assert collect_sorted_rows(result_df) == collect_sorted_rows(stats_df)
    assert (
        len(sizes := partition_sizes(result_df)) == 8
        and max(sizes) < 1.25 * stats_df.count() / 8
    )


def test_read_prefers_indexed_partition_column(spark, db):
    db.write(spark.range(800).selectExpr("hash(id) AS scattered", "id"), "keyed")
    db._execute('CREATE INDEX by_id ON keyed ("id")')
    ranges = (
        db.read("keyed").groupBy(F.spark_partition_id()).agg(F.max("id") - F.min("id"))
    )
    assert [width for _, width in ranges.collect()] == [99] * 8


@pytest.mark.parametrize(
    "mishap", ["dies after its commit", "runs twice", "dies halfway"]
)
def test_write_retries_only_uncommitted_batches(spark, db, monkeypatch, mishap):
    monkeypatch.setattr(database, "_ROWS_PER_TRANSACTION", 6000)
    insert = Database._insert
    attempts = Counter()
    duplicate_key_errors = []

    def flaky_insert(self, df, table):
        ids = frozenset(row_id for (row_id,) in df.select("id").collect())
        attempts[ids] += 1
        if 0 not in ids or attempts[ids] > 1:
            return insert(self, df, table)
        if mishap == "dies halfway":
            return insert(
                self, inject_failure(df, "monotonically_increasing_id() = 5500"), table
            )
        insert(self, df, table)
        if mishap == "runs twice":
            with pytest.raises(Exception, match="duplicate key") as exc_info:
                insert(self, df, table)
            duplicate_key_errors.append(exc_info.value)
        return inject_failure(df).collect()

    monkeypatch.setattr(Database, "_insert", flaky_insert)
    replace(db, connections=2).write(spark.range(18_000), "retried")
    assert collect_sorted_rows(db.read("retried")) == [
        (row_id,) for row_id in range(18_000)
    ]
    assert sorted(count for ids, count in attempts.items() if ids) == [
        1,
        1,
        2 if mishap == "dies halfway" else 1,
    ]
    assert (table_names(db), len(duplicate_key_errors)) == (
        [("RETRIED",)],
        mishap == "runs twice",
    )


def test_write_all_replaces_tables_atomically(spark, db, monkeypatch):
    db.write_all({"one": spark.range(1), "two": spark.range(2)})
    insert = Database._insert
    monkeypatch.setattr(
        Database,
        "_insert",
        lambda self, df, table: insert(self, inject_failure(df, "id = 7"), table),
    )
    with pytest.raises(Exception, match="stopped"):
        db.write_all({"one": spark.range(5), "two": spark.range(9)}, replace=True)
    assert (db.count("one"), db.count("two"), table_names(db)) == (
        1,
        2,
        [("ONE",), ("TWO",)],
    )
