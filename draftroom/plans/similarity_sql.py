"""Reference SQL for drill imputation in `similarity`, using brute-force KNN per position."""

from draftroom.football import DRILLS
from draftroom.plans.features_sql import POSITION_GROUP_MOMENTS, TRAITS
from draftroom.plans.prospects_sql import each

_WITH_MEDIANS = f"""
    WITH traits AS ({TRAITS}),
    sized AS (SELECT * FROM traits WHERE height IS NOT NULL AND weight IS NOT NULL),
    nearest AS (
        SELECT a.prospect_id, unnest(arg_min(b.prospect_id, (
                   round(sqrt(pow(a.height - b.height, 2) + pow(a.weight - b.weight, 2))
                         + (a.age_bin <> b.age_bin)::INTEGER, 9),
                   b.prospect_id
               ), 5)) AS neighbour_id
        FROM sized a JOIN sized b ON b.pos = a.pos AND b.prospect_id <> a.prospect_id
        GROUP BY a.prospect_id
    ),
    medians AS (
        SELECT n.prospect_id,
               {each("CASE WHEN 2 * count({0}) >= count(*) THEN median({0}) END AS {0}", DRILLS)}
        FROM nearest n JOIN sized ON sized.prospect_id = n.neighbour_id
        GROUP BY n.prospect_id
    )
"""

KNN_IMPUTED_DRILLS = f"""
    {_WITH_MEDIANS}
    SELECT prospect_id, {each("coalesce(t.{0}, m.{0}) AS {0}", DRILLS)},
           list_sum([{each("(t.{0} IS NULL AND m.{0} IS NOT NULL)::INTEGER", DRILLS)}])::INTEGER
               AS n_filled
    FROM traits t LEFT JOIN medians m USING (prospect_id)
"""

DRILL_IMPUTATION_ERRORS = f"""
    {_WITH_MEDIANS}
    SELECT measure, count(*) AS n_values, avg(abs(x - guess)) AS neighbour_mae,
           avg(abs(x - fill_value)) AS group_fill_mae
    FROM (FROM traits UNPIVOT (x FOR measure IN ({each("{0}", DRILLS)})))
    JOIN (FROM medians UNPIVOT (guess FOR measure IN ({each("{0}", DRILLS)})))
        USING (prospect_id, measure)
    JOIN ({POSITION_GROUP_MOMENTS}) USING (position_group, measure)
    GROUP BY measure
"""
