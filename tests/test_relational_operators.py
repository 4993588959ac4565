import math
import random
import statistics
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from draftroom.operators import reshape
from draftroom.operators.cleaning import (
    clean_names,
    drop_columns,
    missing_to_null,
    rename_columns,
    with_ratios,
)
from draftroom.operators.components import cluster_by_shared_keys, connected_components
from draftroom.operators.dedup import keep_first, keep_last, top_rows
from draftroom.operators.joins import (
    diff_tables,
    join_earlier_period,
    lookup,
    outer_lookup,
    patch_cells,
    unmatched,
)
from draftroom.operators.ordering import with_position
from draftroom.operators.rollup import merge_totals, group_medians
from draftroom.workspace import create_local_df
from tests.support import collect_sorted_rows, settings

# Disable AQE partition coalescing so that even small inputs span several partitions.
NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_clean_names_normalizes_headers_and_rejects_collisions():
    headers = [
        "Player Code",
        "Kick/Punt Blocked",
        "Tackle-For-Loss",
        " Home \t Town ",
        "",
    ]
    assert clean_names(headers) == [
        "player_code",
        "kick_punt_blocked",
        "tackle_for_loss",
        "home_town",
        "unnamed_4",
    ]
    with pytest.raises(ValueError, match="Rush Att.*rush-att"):
        clean_names(["Rush Att", "Year", "rush-att"])


def test_unknown_columns_cannot_be_dropped_or_renamed(spark):
    df = create_local_df(spark, [(1, 2)], "a int, b int")
    assert rename_columns(df, {"a": "b", "b": "a"}).first().asDict() == {"b": 1, "a": 2}
    with pytest.raises(ValueError, match="typo"):
        drop_columns(df, ["a", "typo"])
    with pytest.raises(ValueError, match="typo"):
        rename_columns(df, {"typo": "c"})


def test_only_exact_missing_value_markers_become_null(spark):
    df = create_local_df(
        spark,
        [("", math.nan), ("NA", 0.0), ("na", -1.5), (" ", None)],
        "text string, number double",
    )
    assert collect_sorted_rows(missing_to_null(df)) == [
        (None, None),
        (None, 0.0),
        (" ", None),
        ("na", -1.5),
    ]


def test_ratio_is_null_for_zero_denominator(spark):
    df = create_local_df(spark, [(-3, 2), (3, 0)], "yards int, carries int")
    assert collect_sorted_rows(
        with_ratios(df, {"ypc": ("yards", "carries")}), "ypc"
    ) == [(None,), (-1.5,)]


def test_deduplication_keeps_whole_rows_and_ranks_nulls_last(spark):
    rows = [
        (1, 3, 2005, "a"),
        (1, 4, 2006, "b"),
        (1, 4, 2007, None),
        (1, None, 2008, "d"),
        (None, 1, 2005, "e"),
    ]
    df = create_local_df(spark, rows, "player int, rank int, year int, note string")
    assert collect_sorted_rows(keep_last(df, ["player"], ["rank", "year"])) == [
        rows[4],
        rows[2],
    ]
    assert collect_sorted_rows(keep_first(df, ["player"], ["rank", "year"])) == [
        rows[4],
        rows[0],
    ]


def test_top_rows_are_numbered_in_order(spark):
    assert collect_sorted_rows(
        top_rows(spark.range(100, numPartitions=7), [F.desc("id")], 3)
    ) == [(97, 3), (98, 2), (99, 1)]


def test_outer_lookup_matches_full_outer_join(spark):
    df = create_local_df(
        spark, [("a", 1), ("a", 2), ("b", 3), (None, 4)], "key string, x int"
    )
    lookup_df = create_local_df(
        spark, [("a", 10), ("c", 30), (None, 40)], "key string, x int"
    )
    joined_df = outer_lookup(df, lookup_df, ["key"], "x", suffix="_y")
    assert joined_df.columns == ["key", "x", "x_y"]
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        df.join(lookup_df, "key", "full")
    )
    assert collect_sorted_rows(unmatched(df, lookup_df, ["key"])) == [
        (None, 4),
        ("b", 3),
    ]


def test_lookup_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError, match="id is bigint on one side and int"):
        lookup(spark.range(1), create_local_df(spark, [(0,)], "id int"), ["id"])


def test_patch_cells_applies_only_non_null_values_to_existing_rows(spark):
    base_df = create_local_df(
        spark, [(1, "x", 10), (2, "y", 20), (4, None, 40)], "id int, text string, n int"
    )
    patches_df = create_local_df(
        spark, [(2, None, 25), (3, "z", 30), (4, "w", 40)], base_df.schema
    )
    assert collect_sorted_rows(
        patch_cells(base_df, patches_df, ["id"], ["text", "n"])
    ) == [
        (1, "x", 10, 0),
        (2, "y", 25, 1),
        (4, "w", 40, 1),
    ]


def test_diff_tables_labels_every_change_type(spark):
    old_df = create_local_df(
        spark, [(1, None), (2, None), (3, "gone")], "id int, text string"
    )
    new_df = create_local_df(spark, [(1, None), (2, "now"), (4, None)], old_df.schema)
    expected = [
        (1, "same", None),
        (2, "update", "now"),
        (3, "delete", "gone"),
        (4, "insert", None),
    ]
    assert collect_sorted_rows(diff_tables(old_df, new_df, ["id"])) == expected


def test_join_earlier_period_matches_only_consecutive_periods(spark):
    df = create_local_df(
        spark,
        [(1, 2005, 10), (1, 2006, 20), (1, 2008, 40)],
        "player int, year int, yards int",
    )
    expected = [
        (2005, 10, None),
        (2006, 20, 10),
        (2007, None, 20),
        (2008, 40, None),
        (2009, None, 40),
    ]
    assert (
        collect_sorted_rows(
            join_earlier_period(df, ["player"], "year"),
            "year",
            "yards",
            "previous_yards",
        )
        == expected
    )


def test_incremental_totals_match_full_aggregation(spark):
    rows = [
        (1, 2005, 1.5),
        (1, 2006, math.nan),
        (2, 2005, None),
        (3, 2006, -2.0),
        (3, 2006, -2.0),
    ]
    games_df = create_local_df(spark, rows, "player int, year int, sack double")
    merge_args = (["player"], ["sack"], "year")
    incremental_df = merge_totals(
        merge_totals(None, games_df.filter("year = 2006"), *merge_args),
        games_df.filter("year = 2005"),
        *merge_args,
    )
    assert (
        collect_sorted_rows(incremental_df)
        == collect_sorted_rows(merge_totals(None, games_df, *merge_args))
        == [(1, 2006, 1.5), (2, 2005, 0), (3, 2006, -4)]
    )


def test_pivot_infers_columns_and_enforces_column_limit(spark, monkeypatch):
    rows = [("p", "b.b", -2.0), ("p", "b.b", -1.0), ("q", "a", None)]
    long_df = create_local_df(spark, rows, "key string, metric string, value double")
    wide_df = reshape.pivot_max(long_df, "key", "metric", "value")
    assert (wide_df.columns, collect_sorted_rows(wide_df)) == (
        ["key", "a", "b.b"],
        [("p", 0, -1), ("q", 0, 0)],
    )
    monkeypatch.setattr(reshape, "MAX_DISCOVERED_COLUMNS", 1)
    with pytest.raises(ValueError, match="more than 1"):
        reshape.pivot_max(long_df, "key", "metric", "value")


def test_positions_span_partitions_and_restart_per_group(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice("aaaabc"), value, rng.randint(0, 3))
        for value in rng.sample(range(1000), 300)
    ]
    df = create_local_df(spark, rows, "team string, value int, weight int")
    sorted_rows = sorted(rows, key=lambda row: row[1])
    with settings(spark, NO_COALESCE_SETTINGS):
        overall = (
            with_position(df, [F.desc("value")], "at").select("value", "at").collect()
        )
        grouped = collect_sorted_rows(
            with_position(df, ["value"], "at", within=["team"]), "value", "at"
        )
        weighted = collect_sorted_rows(
            with_position(df, ["value"], "at", weight="weight"), "value", "at"
        )
    assert overall == [
        (value, position)
        for position, (_, value, _) in enumerate(reversed(sorted_rows))
    ]
    assert grouped == [
        (value, sum(t == team and v < value for t, v, _ in rows))
        for team, value, _ in sorted_rows
    ]
    assert [position for _, position in weighted] == list(
        accumulate((weight for *_, weight in sorted_rows[:-1]), initial=0)
    )


def test_group_medians_are_exact(spark):
    rng = random.Random(2)
    values_by_size = {
        size: [float(rng.randrange(40)) for _ in range(size)]
        for size in (1, 2, 3, 4, 5, 6, 200, 201)
    }
    df = create_local_df(
        spark,
        [(size, value) for size, group in values_by_size.items() for value in group],
        "size int, value double",
    )
    with settings(spark, NO_COALESCE_SETTINGS):
        medians = collect_sorted_rows(
            group_medians(
                df.groupBy("size", "value").count(), ["size"], "value", "count"
            )
        )
    assert dict(medians) == {
        size: statistics.median(group) for size, group in values_by_size.items()
    }


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    chain = [(n, n + 1) for n in range(120)]
    star = [(200, n) for n in range(201, 260)]
    edges_df = create_local_df(
        spark,
        [*chain, *star, (300, 301), (301, 302), (302, 300), (7, 7), (5, None)],
        "a int, b int",
    )
    members_df = (
        connected_components(edges_df)
        .groupBy("component")
        .agg(F.sort_array(F.collect_list("node")).alias("nodes"))
    )
    assert collect_sorted_rows(members_df, "nodes") == [
        (list(range(121)),),
        (list(range(200, 260)),),
        ([300, 301, 302],),
    ]


def test_clustering_ignores_null_keys_and_cross_column_matches(spark):
    rows = [
        (1, "u", "n"),
        (2, None, "n"),
        (3, "v", "n"),
        (4, "v", None),
        (5, None, "u"),
        (6, None, None),
        (7, None, None),
    ]
    clustered_df = cluster_by_shared_keys(
        create_local_df(spark, rows, "id int, url string, name string"),
        "id",
        "url",
        "name",
    )
    members_df = clustered_df.groupBy("cluster").agg(
        F.sort_array(F.collect_list("id")).alias("ids")
    )
    assert collect_sorted_rows(members_df, "ids") == [
        ([1, 2, 3, 4],),
        ([5],),
        ([6],),
        ([7],),
    ]
