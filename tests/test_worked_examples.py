"""Test reports against hand-calculated results on small datasets. All names are fictional."""

import math

import pytest

from draftroom.plans import baseline, features, preparation, quality, seasons
from tests.support import collect_sorted_rows, write_tables


def make_records(columns, *rows):
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


@pytest.fixture(scope="module")
def college_dir(tmp_path_factory):
    """Write the sample college tables and return their directory.

    Includes two quarterbacks named Al Bo who both match two combine results, a kicker,
    and a player missing from the rosters.
    """
    return write_tables(
        tmp_path_factory.mktemp("college"),
        conferences=make_records("conference_code name", (1, "Coast")),
        teams=make_records(
            "team_code name conference_code", (10, "North", 1), (20, "South", 9)
        ),
        rosters=make_records(
            "year player_code team_code first_name last_name class position",
            (2008, 1, 20, "Al", "Bo", "JR", "QB"),
            (2009, 1, 10, "Al", "Bo", "SR", "QB"),
            (2009, 2, 10, "Al", "Bo", "SR", "QB"),
            (2009, 3, 10, "Cy", "Do", "SR", "K"),
            (2009, 4, 99, None, "Ek", "FR", "K"),
        ),
        player_game_stats=make_records(
            "year player_code game_code rush_yard",
            (2008, 1, 1, 5),
            (2009, 1, 2, 10),
            (2009, 1, 2, 10),
            (2009, 2, 2, 7),
            (2009, 3, 2, None),
            (2009, 5, 2, 100),
        ),
        combine_results=make_records(
            "year firstname lastname position round",
            (2010, "Al", "Bo", "QB", 2),
            (2012, "A.L.", "BO", "QB", 0),
            (2010, "Fy", "Go", "WR", 1),
            (2010, None, "Go", "WR", 1),
        ),
    )


@pytest.fixture(scope="module")
def prospect_dir(tmp_path_factory):
    """Write the sample prospect tables and return their directory.

    Includes four quarterbacks from prior years (player d has no 40-yard dash time)
    and two from a new draft class.
    """
    common_fields = {"pos": "QB", "height": "6-0"} | dict.fromkeys(
        ("vertical", "broad", "bench", "threecone", "shuttle"), 1.0
    )
    combine_records = make_records(
        "url year player college weight forty",
        ("a", 2000, "A", "North", 200, 4.0),
        ("b", 2000, "B", "North", 200, 5.0),
        ("c", 2001, "C", "North", 220, 6.0),
        ("d", 2001, "D", "South", 220, None),
        ("e", 2002, "E", "North", 230, None),
        ("f", 2002, "F", "West", 210, 5.0),
        ("a", 2000, "A", "North", 999, 9.0),
    )
    return write_tables(
        tmp_path_factory.mktemp("prospects"),
        combines=[row | common_fields for row in combine_records],
        drafts=make_records("url round", ("a", 1), ("b", 4), (None, 7)),
        college_stats=make_records(
            "url stat value",
            ("a", "rush.att", 3),
            ("a", "rush_att", 5),
            ("z", "rush.att", 1),
            ("z", "stray", 1),
            ("NA", "games", 1),
        ),
    )


def test_conference_season_totals(spark, college_dir):
    totals_df = seasons.conference_season_totals(spark, college_dir)
    assert collect_sorted_rows(
        totals_df, "year", "conference", "n_rows", "n_players", "rush_yard"
    ) == [
        (2008, None, 1, 1, 5),
        (2009, None, 1, 1, 100),
        (2009, "Coast", 4, 3, 27),
    ]


def test_validate_sources(spark, college_dir, prospect_dir):
    def collect_failed_checks(data_dir):
        return collect_sorted_rows(
            quality.validate_sources(spark, data_dir).filter("n_failed > 0")
        )

    assert collect_failed_checks(college_dir) == [
        ("game_repeated_row", 6, 1),
        ("game_unknown_player", 6, 1),
        ("roster_incomplete", 5, 1),
        ("roster_unknown_team", 5, 1),
        ("team_unknown_conference", 2, 1),
    ]
    assert collect_failed_checks(prospect_dir) == [
        ("combine_repeated_key", 7, 1),
        ("draft_no_key", 3, 1),
    ]


def test_source_overlap(spark, prospect_dir):
    assert collect_sorted_rows(quality.source_overlap(spark, prospect_dir)) == [
        ("a", 1, 1, 1, 1, 2, 2),
        ("b", 1, 1, 0, 1, 1, 0),
        *((key, 0, 1, 0, 0, 1, 0) for key in "cdef"),
        ("z", 0, 0, 1, 0, 0, 2),
    ]


def test_college_metric_coverage(spark, prospect_dir):
    coverage = collect_sorted_rows(quality.college_metric_coverage(spark, prospect_dir))
    assert coverage == [("rush_att", True, 2, 1), ("stray", False, 1, 0)]


def test_baseline_forecast(spark, prospect_dir):
    with_history_df = baseline.baseline_forecast(spark, prospect_dir).dropna()
    assert collect_sorted_rows(with_history_df) == [
        ("c3", 2001, 8, 2, 5 / 2),
        ("c5", 2002, 8, 3, 13 / 3),
    ]


def test_imputation_share_by_round(spark, prospect_dir):
    imputed_forty = 5 - math.sqrt(2 / 3)
    shares_df = features.imputation_share_by_round(spark, prospect_dir).filter(
        "measure = 'forty'"
    )
    assert collect_sorted_rows(shares_df.drop("measure")) == [
        (1, 1, 0, 0, 4, 4),
        (4, 1, 0, 0, 5, 5),
        (8, 4, 2, 0.5, 5.5, pytest.approx((11 + 2 * imputed_forty) / 4)),
    ]


def test_features_for_new_class(spark, prospect_dir):
    # Prior 40-yard dash times of 4, 5 and 6 give an imputed value of 4, so the mean becomes 4.75.
    forty_stddev = math.sqrt(2.75 / 3)
    weight_stddev = math.sqrt(400 / 3)
    features_df = preparation.features_for_new_class(spark, prospect_dir)
    assert collect_sorted_rows(
        features_df, "college_tier", "height", "weight", "forty"
    ) == [
        pytest.approx((1, 0, 20 / weight_stddev, -0.75 / forty_stddev)),
        pytest.approx((4, 0, 0, 0.25 / forty_stddev)),
    ]
