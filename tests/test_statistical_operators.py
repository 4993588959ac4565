import math
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from draftroom.operators.distributions import histograms, kernel_densities
from draftroom.operators.encoding import Encoder
from draftroom.operators.evaluation import (
    area_under_roc,
    regression_scores,
    with_rounded_hits,
)
from draftroom.operators.impute import fill_from_groups, fit_group_fill_values
from draftroom.operators.scaling import Scaler
from draftroom.operators.selection import eliminate_backwards, prune_correlated
from draftroom.operators.sketches import frequent_values
from draftroom.operators.split import TEST, Split, allocate_test_quotas
from draftroom.operators.tiers import (
    count_quartiles,
    frequency_scores,
    size_class,
    tier,
)
from draftroom.workspace import create_local_df
from tests.support import collect_sorted_rows, settings


def create_numeric_df(spark, **columns):
    rows = zip(*(np.asarray(values).tolist() for values in columns.values()))
    return create_local_df(spark, rows, ", ".join(f"{name} double" for name in columns))


@pytest.mark.parametrize(
    ("counts", "tiers"),
    [
        ([0, 1, 2, 3, 4, 6, 9, 20], [4, 4, 3, 3, 2, 2, 1, 1]),
        ([1, 2, 3, 4, 5], [4, 4, 3, 2, 1]),
        ([0, 0, 0, 0, 9], [4, 4, 4, 4, 1]),
    ],
)
def test_count_on_quartile_boundary_stays_in_lower_tier(spark, counts, tiers):
    counts_df = create_numeric_df(spark, n=counts)
    assert collect_sorted_rows(
        counts_df.withColumn("tier", tier(F.col("n"), count_quartiles(counts_df, "n")))
    ) == list(zip(counts, tiers))


@pytest.mark.parametrize(
    ("colleges", "top", "classes"),
    [
        ("a" * 40 + "b" * 15 + "cdefg" * 5, None, {"a": 40, "mid": 15, "small": 25}),
        ("a" * 6 + "bcde", "top", {"top": 6, "small": 4}),
        ("abbccc", None, {"mid": 5, "small": 1}),
        ("aabb", None, {"small": 4}),
    ],
)
def test_rare_categories_are_grouped_into_size_classes(spark, colleges, top, classes):
    scores_df = frequency_scores(
        create_local_df(
            spark, [(name,) for name in [*colleges, None]], "college string"
        ),
        "college",
    )
    class_counts_df = scores_df.groupBy(
        size_class(F.col("college"), F.col("zscore"), "mid", "small", top)
    ).sum("n_rows")
    assert dict(collect_sorted_rows(class_counts_df)) == classes


def test_group_imputation_requires_two_non_null_values(spark):
    rows = [
        ("a", 10.0),
        ("a", 20.0),
        ("a", 30.0),
        ("a", None),
        ("b", 5.0),
        ("b", None),
        (None, None),
    ]
    df = create_local_df(spark, rows, "unit string, x double")
    imputed_df = fill_from_groups(
        df, fit_group_fill_values(df, ["unit"], ["x"]), ["unit"]
    )
    assert collect_sorted_rows(imputed_df) == [
        (None, None),
        ("a", 10),
        ("a", 10),
        ("a", 20),
        ("a", 30),
        ("b", None),
        ("b", 5),
    ]


def test_scaler_uses_sample_stddev_and_zeroes_constant_columns(spark):
    scaler = Scaler.learn(
        create_numeric_df(spark, x=[1, 2, 3], constant=[0.1] * 3).repartition(2),
        ["x", "constant"],
    )
    scaled_df = scaler.apply(
        create_numeric_df(spark, x=[None, 1, 5], constant=[None, 0.1, 7])
    )
    assert collect_sorted_rows(scaled_df) == [(None, None), (-1, 0), (3, 0)]


def test_encoding_drops_the_first_level_and_ignores_unseen_values(spark):
    schema = "pos string, tier int"
    encoder = Encoder.learn(
        create_local_df(spark, [("WR", 1), ("C", 2), ("Tight End", None)], schema),
        {"pos": "", "tier": "tier_"},
    )
    assert encoder.names() == ["tight_end", "wr", "tier_2"]
    encoded_df = encoder.apply(
        create_local_df(spark, [("WR", 2), ("C", 1), ("K", None)], schema)
    )
    assert collect_sorted_rows(encoded_df) == [
        ("C", 1, 0, 0, 0),
        ("K", None, 0, 0, 0),
        ("WR", 2, 0, 1, 1),
    ]
    with pytest.raises(ValueError, match="wr"):
        Encoder.learn(
            create_local_df(spark, [("C", 1), ("WR", 1), ("wr", 1)], schema),
            {"pos": ""},
        )


@given(
    st.dictionaries(st.integers(1, 8), st.integers(1, 10**12), min_size=1),
    st.integers(0, 100),
)
def test_quotas_sum_to_test_size_and_are_proportional_within_one_row(sizes, percent):
    total = sum(sizes.values())
    quotas = allocate_test_quotas(sizes, percent / 100)
    test_size = math.ceil(Fraction(total * percent, 100))
    assert sum(quotas.values()) == test_size
    assert all(
        abs(quotas[label] - Fraction(test_size * size, total)) < 1
        for label, size in sizes.items()
    )


def test_quota_remainder_ties_favour_lower_class_label():
    assert allocate_test_quotas({3: 2, 1: 2, 2: 2}, 0.25) == {1: 1, 2: 1, 3: 0}


def test_stratified_split_depends_on_seed_but_not_partitioning(spark):
    df = spark.range(30_001).selectExpr(
        "id", "CASE WHEN id = 0 THEN 1 WHEN id % 10 = 0 THEN 2 ELSE 8 END AS round"
    )

    def collect_test_rows(input_df, seed):
        return collect_sorted_rows(
            input_df.filter(
                Split.draw(input_df, "round", "id", 0.35, seed).column() == TEST
            )
        )

    baseline = collect_test_rows(df, 30)
    reseeded = collect_test_rows(df, 31)
    assert baseline == collect_test_rows(df.repartition(3), 30) != reseeded
    assert (
        Counter(label for _, label in baseline)
        == Counter(label for _, label in reseeded)
        == {2: 1050, 8: 9451}
    )


def test_split_rejects_duplicate_ids(spark):
    with pytest.raises(ValueError, match="not unique"):
        Split.draw(
            create_local_df(spark, [(1, 1), (1, 1)], "id int, round int"),
            "round",
            "id",
            0.5,
        )


def test_pruning_drops_feature_more_correlated_with_other_features(spark):
    a, c, noise = np.random.default_rng(4).normal(size=(3, 300))
    df = create_numeric_df(
        spark,
        a=a,
        b=a + 0.5 * c,
        c=c,
        constant=np.ones(300),
        twin_1=noise,
        twin_2=-noise,
    )
    pruned = collect_sorted_rows(
        prune_correlated(df, df.columns).filter("NOT kept"),
        "drop_step",
        "column_name",
        "partner",
        "strength",
    )
    assert pruned == [
        (1, "twin_2", "twin_1", 1),
        (2, "b", "a", round(np.corrcoef(a, a + 0.5 * c)[0, 1], 9)),
    ]


def test_backward_elimination_removes_redundant_features_first(spark):
    strong, weak, noise = np.random.default_rng(5).normal(size=(3, 200))
    y = 3 * strong + weak + noise
    df = create_numeric_df(
        spark, constant=np.ones(200), copy=2 * strong, strong=strong, weak=weak, y=y
    )
    steps = collect_sorted_rows(eliminate_backwards(df, df.columns[:-1], "y"))
    assert [step[:3] for step in steps] == [
        (1, "constant", 3),
        (2, "copy", 2),
        (3, "weak", 1),
    ]
    assert steps[-1][3] == pytest.approx(np.corrcoef(strong, y)[0, 1] ** 2)
    assert eliminate_backwards(df, ["strong", "weak"], "constant").isEmpty()


def test_histograms_of_constant_and_empty_columns(spark):
    df = create_numeric_df(
        spark, spread=[0, 1, 4], constant=[3, 3, None], empty=[None] * 3
    )
    assert collect_sorted_rows(histograms(df, df.columns, bins=2)) == [
        ("constant", 1, 2.5, 3, 0, 0),
        ("constant", 2, 3, 3.5, 2, 2),
        ("spread", 1, 0, 2, 2, 1 / 3),
        ("spread", 2, 2, 4, 1, 1 / 6),
    ]


def test_kernel_density_integrates_to_one_and_is_null_for_constant_column(spark):
    df = create_numeric_df(spark, spread=[1, 2, 2, 5], constant=[3] * 4)
    areas_df = (
        kernel_densities(df, df.columns, np.arange(-10, 16, 0.25).tolist())
        .groupBy("series")
        .agg(F.sum("density") / 4)
    )
    assert dict(collect_sorted_rows(areas_df)) == {
        "spread": pytest.approx(1),
        "constant": None,
    }


def test_predictions_are_rounded_half_to_even(spark):
    predictions_df = create_local_df(
        spark,
        [(2, 2.5), (3, 2.5), (3, 3.2), (4, 3.5), (4, None)],
        "actual int, predicted double",
    )
    hits = collect_sorted_rows(
        with_rounded_hits(predictions_df), "actual", "hit", "hit_rate"
    )
    assert hits == [(2, True, 1), (3, False, 0.5), (3, True, 0.5), (4, True, 1)]


def test_r_squared_is_null_for_constant_labels(spark):
    predictions_df = create_local_df(
        spark,
        [(1, 2, 4.0), (1, 2, 2.0), (2, 5, 4.0)],
        "year int, actual int, predicted double",
    )
    expected = [
        ("1", 2, None, 2, 1),
        ("2", 1, None, 1, 1),
        ("all", 3, pytest.approx(1 / 6), 5 / 3, 1),
    ]
    assert collect_sorted_rows(regression_scores(predictions_df, by="year")) == expected


def test_roc_auc_counts_ties_as_half(spark):
    predictions_df = create_local_df(
        spark,
        [(0, 0.1), (0, 0.5), (1, 0.5), (0, 0.7), (1, 0.9)],
        "actual int, chance double",
    )
    assert area_under_roc(predictions_df, "chance") == 4.5 / 6
    assert area_under_roc(predictions_df.filter("actual = 1"), "chance") is None


def test_frequent_values_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    df = spark.range(60_000).selectExpr(
        "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 93 = 1 THEN -2 "
        "WHEN id % 210 = 2 THEN -3 ELSE id END AS v"
    )
    assert dict(collect_sorted_rows(frequent_values(df, ["v"], 0.01))) == pytest.approx(
        {-1: 20_000, -2: 646}, abs=150
    )
    assert frequent_values(df.filter("v < -9"), ["v"], 0.01).isEmpty()
