import math

import pytest
from pyspark.sql import functions as F

from draftroom import football
from draftroom.functions.categories import (
    bin_by_thresholds,
    map_categories,
    ordinal_rank,
    recode,
)
from draftroom.functions.text import (
    normalize_name,
    fallback_key,
    height_in_inches,
    metric_name,
)
from draftroom.functions.wide import expr_per_column
from draftroom.plans.positions import side_of_ball, standard_group, standard_position
from draftroom.workspace import create_local_df


def assert_maps(spark, expression, cases, data_type="string"):
    """Assert that `expression`, evaluated on column x, maps each key of `cases` to its value."""
    results = (
        create_local_df(spark, [(case,) for case in cases], f"x {data_type}")
        .select(expression)
        .collect()
    )
    assert dict(zip(cases, (result for (result,) in results))) == cases


def test_height_in_inches_parses_valid_values_and_nulls_invalid_ones(spark):
    valid = {"6-2": 74, "5-0": 60, "10-11": 131, "0-8": 8, " 5 - 011 ": 71}
    invalid = dict.fromkeys(
        [
            "2",
            None,
            "",
            "6-",
            "-6",
            "6-2-1",
            "2-Jun",
            "6-1.5",
            "6–3",
            "6-2\n",
            "12345-1",
            "６-２",
        ]
    )
    assert_maps(spark, height_in_inches("x"), valid | invalid)


def test_ages_are_binned_with_default_for_missing_values(spark):
    bins = bin_by_thresholds(
        F.col("x"), football.AGE_THRESHOLDS, football.AGE_BINS, football.DEFAULT_AGE_BIN
    )
    cases = dict.fromkeys([0.0, 0.23, 21.0], "under_22yo") | dict.fromkeys(
        [24.0, 45.0], "over_23yo"
    )
    assert_maps(
        spark,
        bins,
        cases | dict.fromkeys([22.0, 22.2521, 23.0, None, math.nan], "22-23yo"),
        "double",
    )


def test_binning_defaults_missing_values_to_null_and_validates_label_count(spark):
    assert_maps(
        spark,
        bin_by_thresholds(F.col("x"), [1], ["low", "high"]),
        {1.0: "high", math.nan: None},
        "double",
    )
    with pytest.raises(ValueError, match="2 labels"):
        bin_by_thresholds(F.col("x"), [1], ["only"])


def test_fallback_key_is_never_partial(spark):
    rows = [
        ("page/1", "Ab Cd", 2004),
        (None, "Ab Cd", 2004),
        (None, None, 2004),
        (None, "Ab Cd", None),
    ]
    keys = create_local_df(spark, rows, "url string, player string, year int").select(
        fallback_key("url", "player", "year")
    )
    assert [key for (key,) in keys.collect()] == ["page/1", "Ab Cd-2004", None, None]


def test_normalize_name_only_lowercases_and_removes_dots(spark):
    assert_maps(
        spark,
        normalize_name("x"),
        {"A.J.": "aj", "ÉMILE ": "émile ", "O'Neil-Jr.": "o'neil-jr", None: None},
    )


def test_metric_name_replaces_all_dots_with_underscores(spark):
    assert_maps(
        spark,
        metric_name("x"),
        {"kick.return.td": "kick_return_td", "Rush_Att": "Rush_Att"},
    )


def test_draft_positions_are_grouped_by_exact_code(spark):
    cases = {
        "T": "OL",
        "FB": "RB",
        "NT": "DL",
        "S": "DB",
        "LS": "ST",
        "TE": "TE",
        "qb": None,
        "QB ": None,
        None: None,
    }
    assert_maps(spark, map_categories("x", football.DRAFT_POSITION_GROUPS), cases)


def test_position_corrections_preserve_unmapped_codes_and_are_idempotent(spark):
    recoded = recode("x", football.POSITION_CORRECTIONS)
    cases = {
        "P": "ST",
        "K": "ST",
        "LS": "ST",
        "T": "OT",
        "G": "OG",
        "S": "FS",
        "NT": "DT",
        "t": "t",
        "": "",
        None: None,
    }
    assert_maps(spark, recoded, cases)
    assert_maps(spark, recode(recoded, football.POSITION_CORRECTIONS), cases)


def test_roster_codes_roll_up_to_side_of_ball(spark):
    assert_maps(
        spark,
        standard_position("x"),
        {"TB": "RB", "DB": "CB", "S": "SS", "MLB": "ILB", "ATH": "OTH", "T": None},
    )
    cases = {"SE": "offense", "ROV": "defense", "SN": "special_teams", "ATH": None}
    assert_maps(spark, side_of_ball(standard_group(standard_position("x"))), cases)


def test_classes_rank_from_freshman_to_senior(spark):
    assert_maps(
        spark,
        ordinal_rank("x", football.CLASSES),
        {"FR": 1, "SO": 2, "JR": 3, "SR": 4, "Sr": None, None: None},
    )


def test_expr_per_column_handles_special_characters_in_column_names(spark):
    df = create_local_df(spark, [(1, 2)], "`a.b` int, `22-23 ``yo``` int")
    assert df.select(
        expr_per_column(df.columns, "{0} + 1", "{}!")
    ).first().asDict() == {
        "a.b!": 2,
        "22-23 `yo`!": 3,
    }
