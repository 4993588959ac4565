"""Reference SQL for the `preparation` queries."""

from draftroom.plans.features_sql import with_features
from draftroom.plans.preparation import NUMERIC_FEATURES, SCALED_COLUMNS
from draftroom.plans.prospects_sql import PROSPECT_TABLE, each

_ZSCORE = """
    CASE WHEN (SELECT min({0}) < max({0}) FROM complete)
         THEN ({0} - (SELECT avg({0}) FROM complete)) / (SELECT stddev_samp({0}) FROM complete)
         WHEN {0} IS NOT NULL THEN 0 END AS {0}
"""


def _split(relation: str, test_share: str) -> str:
    return f"""
        WITH rounds AS (
            SELECT round, count(*) AS round_rows, sum(count(*)) OVER () AS n,
                   ceil(n * {test_share})::BIGINT AS places
            FROM {relation} GROUP BY round
        ),
        floored AS (
            SELECT *, places * round_rows // n AS sure,
                   row_number() OVER (ORDER BY places * round_rows % n DESC, round) AS claim
            FROM rounds
        ),
        quotas AS (
            SELECT round, round_rows,
                   (sure + (claim <= places - sum(sure) OVER ())::INTEGER)::BIGINT
                       AS round_test_rows
            FROM floored
        )
        SELECT prospect_id, round,
               IF(row_number() OVER (PARTITION BY round ORDER BY md5('30:' || prospect_id))
                      <= round_test_rows,
                  'test', 'train') AS split,
               round_rows, round_test_rows
        FROM {relation} JOIN quotas USING (round)
    """


WITH_MODEL_INPUT = f"""
    {with_features()},
    scaled AS (SELECT prospect_id, combine_participant, {each(_ZSCORE, SCALED_COLUMNS)} FROM complete),
    splits AS ({_split("complete", "0.35")}),
    categories AS (
        SELECT prospect_id, unnest([1, 2, 3]) AS family,
               unnest([pos, 'tier_' || college_tier, age_bin]) AS own
        FROM complete
    ),
    levels AS (
        SELECT DISTINCT family, own AS level
        FROM categories QUALIFY own > min(own) OVER (PARTITION BY family)
    ),
    encoded AS (
        SELECT prospect_id, list((own = level)::DOUBLE ORDER BY family, level) AS flags,
               string_agg(lower(level), ',' ORDER BY family) FILTER (own = level) AS indicators
        FROM categories JOIN levels USING (family)
        GROUP BY prospect_id
    ),
    model_input AS (
        SELECT prospect_id, round, split, {each("{0}", NUMERIC_FEATURES)},
               coalesce(indicators, '') AS indicators,
               list_concat([{each("{0}::DOUBLE", NUMERIC_FEATURES)}], flags) AS features
        FROM splits JOIN scaled USING (prospect_id) LEFT JOIN encoded USING (prospect_id)
    )
"""

MODELING_TABLE = f"{WITH_MODEL_INPUT} SELECT * EXCLUDE (features) FROM model_input"

FEATURE_VECTORS = f"""
    {WITH_MODEL_INPUT}
    SELECT prospect_id, round AS label, len(features)::INTEGER AS n_features, features
    FROM model_input
"""

STRATIFIED_SPLIT = _split(f"({PROSPECT_TABLE})", "0.25")

NEW_CLASS_FEATURES = f"""
    {with_features(learned_from="year < (SELECT max(year) FROM traits)")}
    SELECT prospect_id, position_group, age_bin, college_tier, {each(_ZSCORE, SCALED_COLUMNS)}
    FROM filled WHERE year = (SELECT max(year) FROM traits)
"""
