"""Tests for nearest-neighbour search and KNN imputation, checked against brute force."""

import math

import numpy as np
import pytest
from draftroom.operators import boxes
from draftroom.operators.impute import fill_sequentially
from draftroom.plans.preparation_sql import MODELING_TABLE
from draftroom.workspace import create_local_df
from tests.support import collect_sorted_rows

SCHEMA = "id int, unit string, shade string, x double, y double, z double"


def clustered_rows():
    """Build rows with grid ties, a dense cluster, duplicates, outliers, tiny blocks and invalid values."""
    rng = np.random.default_rng(6)
    points = [
        *rng.integers(0, 6, (300, 3)),
        *rng.normal(50, 1e-3, (300, 3)),
        *np.ones((300, 3)),
        *rng.normal(0, 1e6, (9, 3)),
    ]
    rows = [
        (
            str(rng.choice(["big", "big", "other"])),
            rng.choice(["red", None]),
            *map(float, point),
        )
        for point in points
    ]
    rows += [
        ("pair", "red", 0.0, 0.0, 0.0),
        ("pair", "red", 3.0, 4.0, 0.0),
        ("alone", "red", 1.0, 1.0, 1.0),
    ]
    rows += [
        (None, "red", 1.0, 1.0, 1.0),
        *(
            ("big", "red", invalid_x, 1.0, 1.0)
            for invalid_x in (None, math.nan, math.inf)
        ),
    ]
    return [
        (int(row_id), *row) for row_id, row in zip(rng.permutation(len(rows)), rows)
    ]


def brute_force_neighbours(rows, k):
    valid_rows = [
        row for row in rows if row[1] and row[3] is not None and math.isfinite(row[3])
    ]

    def find_nearest(row):
        candidates = (
            other for other in valid_rows if other[1] == row[1] and other is not row
        )
        return sorted(
            (round(math.dist(row[3:], other[3:]) + (row[2] != other[2]), 9), other[0])
            for other in candidates
        )[:k]

    return {row[0]: find_nearest(row) for row in valid_rows}


def brute_force_impute(
    pdf, target_cols, feature_cols, id_col, group_col, categorical_cols
):
    """Impute missing values in pandas as a reference for `fill_sequentially`."""
    pdf = pdf.sort_values(id_col).reset_index(drop=True)
    values = pdf[[*target_cols, *feature_cols]].astype(float)
    mean = values.mean()
    stddev = values.std().replace(0, np.inf)
    z_scores = (values - mean) / stddev
    z_scores = z_scores.fillna(
        z_scores.groupby(pdf[group_col]).transform("mean")
    ).fillna(0)
    category_codes = np.column_stack(
        [pdf[name].factorize()[0] for name in categorical_cols]
    )
    for column in target_cols:
        points = z_scores.drop(columns=column).to_numpy()
        donors = np.flatnonzero(values[column].notna())
        for row in np.flatnonzero(values[column].isna()):
            distances = np.linalg.norm(points[donors] - points[row], axis=1)
            distances += (category_codes[donors] != category_codes[row]).sum(axis=1)
            nearest = donors[distances.round(9).argsort(kind="stable")[:5]]
            values.loc[row, column] = values[column][nearest].median()
        z_scores[column] = ((values[column] - mean[column]) / stddev[column]).fillna(0)
    return values[list(target_cols)].to_numpy()


def test_box_sizes_are_balanced_for_skewed_points(spark):
    points = spark.range(40_000).selectExpr(
        "id",
        "'' AS block",
        "array(exp(8 * randn(1)), IF(id % 3 = 0, 0D, randn(2))) AS at",
    )
    sizes = [
        size
        for _, size in boxes.Boxes.around(points, 1000, 16)
        .home(points)
        .groupBy("box")
        .count()
        .collect()
    ]
    assert sum(sizes) == 40_000
    assert min(sizes) >= 16 and max(sizes) < 2000


def test_fill_sequentially_uses_previously_imputed_values(spark):
    # Row 0 is imputed with `first` = 10 from row 1. Without that value, its nearest donor for
    # `second` would be row 3 instead of row 2.
    rows = [
        (0, 0.0, None, None),
        (1, 0.0, 10.0, None),
        (2, 5.0, 10.0, 1.0),
        (3, 5.0, 0.0, 2.0),
        (4, 5.0, -20.0, 3.0),
    ]
    df = create_local_df(
        spark, rows, "id int, x double, first double, second double"
    ).selectExpr("*", "double(NULL) AS never", "1 AS unit")
    imputed_df = fill_sequentially(
        df, ["never", "first", "second"], ["x"], "id", groups=["unit"], k=1
    )
    assert collect_sorted_rows(
        imputed_df.where("id = 0"), "first", "second", "never"
    ) == [(10, 1, None)]
