"""Reference SQL for the `sparse_features` outputs that do not depend on a fitted model."""

from draftroom.plans.features_sql import with_features

INDICATOR_SLOTS = f"""
    {with_features()},
    own AS (
        SELECT prospect_id, unnest([1, 2, 3]) AS field,
               unnest([[pos], [college], [college, pos]]) AS level
        FROM complete
    ),
    levels AS (
        SELECT DISTINCT field, level FROM own QUALIFY level > min(level) OVER (PARTITION BY field)
    ),
    numbered AS (
        SELECT *, (row_number() OVER (ORDER BY field, level) - 1)::INTEGER AS slot FROM levels
    )
    SELECT prospect_id, (SELECT count(*) FROM levels)::INTEGER AS n_indicators,
           coalesce(list(slot ORDER BY slot) FILTER (slot IS NOT NULL), []) AS slots
    FROM own LEFT JOIN numbered USING (field, level)
    GROUP BY prospect_id
"""

GAME_PLAYER_MATRIX = """
    WITH cells AS (
        SELECT game_code, (dense_rank() OVER (ORDER BY player_code) - 1)::INTEGER AS slot,
               max(coalesce(rush_yard, 0)::BIGINT + coalesce(pass_yard, 0) + coalesce(rec_yards, 0))
                   AS cell
        FROM player_game_stats GROUP BY game_code, player_code
    )
    SELECT game_code, (SELECT max(slot) + 1 FROM cells) AS n_columns,
           coalesce(list(slot ORDER BY slot) FILTER (cell <> 0), []) AS slots,
           coalesce(list(cell ORDER BY slot) FILTER (cell <> 0), []) AS yards
    FROM cells GROUP BY game_code
"""
