"""Tests for many-to-many joins, checked against a nested loop join."""

import random

import pytest
from pyspark.sql import functions as F

from draftroom.operators.merging import GroupedMerge
from draftroom.workspace import create_local_df
from tests.support import collect_sorted_rows, settings

SCHEMA = "name string, year int, id int, note string"


def random_rows(count, names):
    choice = random.Random(count).choice
    return [
        (choice(names), choice([None, 1, 1, 2]), n, choice(["x", None]))
        for n in range(count)
    ]


def nested_loop_join(left, right, how, nulls_match):
    def keys_match(a, b):
        return a[:2] == b[:2] and (nulls_match or None not in a[:2])

    rows = [(*a, *b[2:]) for a in left for b in right if keys_match(a, b)]
    if how in ("left", "outer"):
        rows += [
            (*a, None, None) for a in left if not any(keys_match(a, b) for b in right)
        ]
    if how in ("right", "outer"):
        rows += [
            (*b[:2], None, None, *b[2:])
            for b in right
            if not any(keys_match(a, b) for a in left)
        ]
    return rows


@pytest.mark.parametrize(
    ("how", "nulls_match"),
    [
        ("inner", True),
        ("outer", True),
        ("outer", False),
        ("left", False),
        ("right", True),
    ],
)
def test_grouped_merge_matches_nested_loop_join(spark, how, nulls_match):
    left = random_rows(150, ["moss"] * 5 + ["", None, "only left"])
    right = random_rows(90, ["moss"] * 5 + ["", None, "only right"])
    dfs = (create_local_df(spark, rows, SCHEMA) for rows in (left, right))
    merge = GroupedMerge(
        *dfs, ["name", "year"], ("id", "id"), how=how, nulls_match=nulls_match
    )
    expected = nested_loop_join(left, right, how, nulls_match)
    expanded = merge.expand(tile_side=3)
    assert expanded.columns == ["name", "year", "id", "note", "id_other", "note_other"]
    assert sorted(map(tuple, expanded.collect()), key=repr) == sorted(
        expected, key=repr
    )
    assert sum(group.n_joined for group in merge.groups().collect()) == len(expected)
    joined_ids = {(row[2], None) for row in expected} | {
        (None, row[4]) for row in expected
    }
    members = collect_sorted_rows(merge.members(), "left_id", "right_id")
    assert sorted(members, key=repr) == sorted(joined_ids - {(None, None)}, key=repr)


def test_members_returns_one_row_per_record_with_skew_on_both_sides(spark):
    people = spark.range(300_000).selectExpr("id", "IF(id % 3 = 0, 0, id) AS name")
    members = GroupedMerge(people, people, ["name"], ("id", "id")).members()
    assert members.agg(F.count("*"), F.max("n_joined")).first() == (600_000, 10**10)


def test_expand_distributes_hot_key_across_partitions(spark):
    people = spark.range(1000).selectExpr("id", "'moss' AS name")
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        pairs = GroupedMerge(people, people, ["name"], ("id", "id")).expand(
            tile_side=250
        )
        partition_sizes = [
            n for _, n in pairs.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 10**6 and max(partition_sizes) < 10**6 / 3


def test_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError, match="types of id"):
        GroupedMerge(
            spark.range(1), spark.range(1).selectExpr("'0' AS id"), ["id"], ("id", "id")
        )
