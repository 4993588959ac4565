"""Reference SQL for the queries in `updates`."""

from draftroom.football import MEASUREMENTS
from draftroom.plans.prospects_sql import (
    FIRST_MEASUREMENTS,
    PROSPECT_TABLE,
    each,
    keyed,
    prospects,
)

_LATEST_YEAR = "(SELECT max(year) FROM (SELECT year FROM drafts UNION ALL SELECT year FROM combines))"

PROSPECT_CHANGES = f"""
    WITH earlier AS ({prospects(f"year IS DISTINCT FROM {_LATEST_YEAR} OR year IS NULL")}),
    later AS ({PROSPECT_TABLE}),
    differing AS (FROM later EXCEPT FROM earlier),
    changes AS (
        SELECT *, CASE WHEN prospect_id NOT IN (SELECT prospect_id FROM earlier) THEN 'insert'
                       WHEN prospect_id IN (SELECT prospect_id FROM differing) THEN 'update'
                       ELSE 'same' END AS change
        FROM later
        UNION ALL
        SELECT *, 'delete' FROM earlier WHERE prospect_id NOT IN (SELECT prospect_id FROM later)
    )
    SELECT prospect_id, change, player_key, year, round, combine_participant, weight FROM changes
"""

_CHANGED = "(patch.{0} IS NOT NULL AND patch.{0} IS DISTINCT FROM base.{0})::INTEGER"

RETESTED_MEASUREMENTS = f"""
    WITH base AS ({FIRST_MEASUREMENTS}),
    patch AS (
        SELECT * FROM ({keyed("combines")})
        WHERE row_no NOT IN (SELECT row_no FROM base) AND height IS NOT NULL AND weight IS NOT NULL
        QUALIFY row_no = max(row_no) OVER (PARTITION BY player_key)
    )
    SELECT base.player_key, base.row_no, patch.row_no AS patch_row_no,
           {each("coalesce(patch.{0}, base.{0}) AS {0}", MEASUREMENTS)},
           list_sum([{each(_CHANGED, MEASUREMENTS)}])::INTEGER AS n_changed
    FROM base LEFT JOIN patch ON patch.player_key = base.player_key
"""
