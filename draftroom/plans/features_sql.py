"""SQL equivalents of the queries in `features`."""

from draftroom.football import DRAFT_POSITION_GROUPS, MEASUREMENTS, MODEL_METRICS
from draftroom.plans.positions_sql import taxonomy_group_sql
from draftroom.plans.prospects_sql import PROSPECT_TABLE, cleaned, each

TRAITS = f"""
    SELECT * REPLACE (
               CASE WHEN regexp_full_match(height, ' *[0-9]{{1,4}} *- *[0-9]{{1,4}} *')
                    THEN 12 * trim(split_part(height, '-', 1))::DOUBLE
                         + trim(split_part(height, '-', 2))::DOUBLE
               END AS height
           ),
           {taxonomy_group_sql("pos", DRAFT_POSITION_GROUPS)} AS position_group,
           CASE WHEN age < 22 THEN 'under_22yo' WHEN age >= 24 THEN 'over_23yo' ELSE '22-23yo' END
               AS age_bin
    FROM ({PROSPECT_TABLE})
"""


def with_features(learned_from: str = "true") -> str:
    """Build a WITH clause that fits tiers and fill values on prospects matching `learned_from`.

    The `filled` CTE applies them to all prospects, and `complete` keeps the rows that match the
    predicate and have no nulls.
    """
    return f"""
        WITH traits AS ({TRAITS}),
        known AS (SELECT * FROM traits WHERE {learned_from}),
        colleges AS (
            SELECT college, count(*) AS n_prospects, count(*) FILTER (round <> 8) AS n_drafted
            FROM known WHERE college IS NOT NULL GROUP BY college
        ),
        edges AS (SELECT unnest(quantile_cont(n_drafted, [0.25, 0.5, 0.75])) AS edge FROM colleges),
        tiers AS (
            SELECT *, (4 - (SELECT count(*) FROM edges WHERE edge < n_drafted))::INTEGER
                   AS college_tier FROM colleges
        ),
        fills AS (
            SELECT position_group, {each("avg({0}) - stddev_samp({0}) AS {0}", MEASUREMENTS)}
            FROM known GROUP BY position_group
        ),
        filled AS (
            SELECT prospect_id, player_key, year, round, pick, team, player, p.college, pos,
                   p.position_group, age_bin,
                   CASE WHEN p.college IS NOT NULL THEN coalesce(t.college_tier, 4) END
                       AS college_tier,
                   {each("coalesce(p.{0}, f.{0}) AS {0}", MEASUREMENTS)},
                   combine_participant, {each("{0}", MODEL_METRICS)}
            FROM traits p
            LEFT JOIN tiers t ON t.college = p.college
            LEFT JOIN fills f ON f.position_group = p.position_group
        ),
        complete AS (
            SELECT * FROM (SELECT * FROM filled WHERE {learned_from}) WHERE COLUMNS(*) IS NOT NULL
        )
    """


def _unpivot_measurements(relation: str) -> str:
    return f"""
        SELECT prospect_id, round, position_group, measure, x
        FROM {relation} UNPIVOT INCLUDE NULLS (x FOR measure IN ({each("{0}", MEASUREMENTS)}))
        WHERE position_group IS NOT NULL
    """


PROSPECT_TRAITS = f"SELECT prospect_id, height::INTEGER AS inches, position_group, age_bin FROM ({TRAITS})"

COLLEGE_TIERS = f"{with_features()} SELECT * FROM tiers"

FEATURE_TABLE = f"{with_features()} SELECT * FROM complete"

COLLEGE_SIZE_CLASSES = f"""
    WITH picks AS ({cleaned("drafts")}),
    counts AS (
        SELECT college, count(*) AS n_rows FROM picks WHERE college IS NOT NULL GROUP BY college
    ),
    scores AS (
        SELECT *, (n_rows - avg(n_rows) OVER ()) / nullif(stddev_pop(n_rows) OVER (), 0) AS zscore
        FROM counts
    )
    SELECT row_no, college, n_rows, zscore,
           CASE WHEN college IS NULL OR zscore >= 2 THEN college
                WHEN zscore >= 0 THEN 'Mid-sized School' ELSE 'Small School' END AS college_group
    FROM picks LEFT JOIN scores USING (college)
"""

POSITION_GROUP_MOMENTS = f"""
    SELECT position_group, measure, count(x) AS n_values, count(*) - count(x) AS n_missing,
           avg(x) AS mean, stddev_samp(x) AS deviation, avg(x) - stddev_samp(x) AS fill_value
    FROM ({_unpivot_measurements(f"({TRAITS})")})
    GROUP BY position_group, measure
"""

IMPUTATION_SHARE_BY_ROUND = f"""
    {with_features()}
    SELECT used.round, measure, count(*) AS n_rows, count(*) - count(seen.x) AS n_filled,
           n_filled / n_rows AS filled_share, avg(seen.x) AS observed_mean,
           avg(used.x) AS overall_mean
    FROM ({_unpivot_measurements("complete")}) used
    JOIN ({_unpivot_measurements("traits")}) seen USING (prospect_id, measure)
    GROUP BY used.round, measure
"""

IMPUTATION_ERROR = f"""
    WITH cells AS ({_unpivot_measurements(f"({TRAITS})")}),
    fills AS (
        SELECT position_group, measure, unnest(['mean', 'mean_minus_sd', 'median']) AS method,
               unnest([avg(x), avg(x) - stddev_samp(x), median(x)]) AS guess
        FROM cells GROUP BY position_group, measure HAVING count(x) >= 2
    ),
    cases AS (
        SELECT measure, unnest(['mean', 'mean_minus_sd', 'median']) AS method
        FROM (SELECT unnest({list(MEASUREMENTS)}) AS measure)
    )
    SELECT measure, method, count(x) AS n_values, avg(abs(x - guess)) AS mae,
           sqrt(avg(pow(x - guess, 2))) AS rmse
    FROM cases
    LEFT JOIN (FROM fills JOIN cells USING (position_group, measure)) USING (measure, method)
    GROUP BY measure, method
"""
