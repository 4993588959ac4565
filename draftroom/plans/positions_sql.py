"""Reference SQL for the `positions` queries."""

from draftroom.football import (
    POSITION_CORRECTIONS,
    SIDES_OF_BALL,
    STANDARD_POSITION_GROUPS,
    STANDARD_POSITIONS,
)
from draftroom.functions.categories import Taxonomy


def taxonomy_group_sql(code_expr: str, taxonomy: Taxonomy) -> str:
    """Build a CASE expression that maps `code_expr` to its group in `taxonomy`."""
    when_clauses = (
        f"WHEN '{member}' THEN '{group}'"
        for group, members in taxonomy.items()
        for member in members
    )
    return f"CASE {code_expr} {' '.join(when_clauses)} END"


POSITION_TAXONOMY = f"""
    WITH standard AS (
        SELECT row_no, position, {taxonomy_group_sql("position", STANDARD_POSITIONS)} AS rolled FROM rosters
    ),
    grouped AS (
        SELECT *, {taxonomy_group_sql("rolled", STANDARD_POSITION_GROUPS)} AS position_group FROM standard
    )
    SELECT *, {taxonomy_group_sql("position_group", SIDES_OF_BALL)} AS side_of_ball FROM grouped
"""

CORRECTED_POSITIONS = f"""
    SELECT row_no, pos, coalesce(correction, pos) AS corrected, correction IS NOT NULL AS changed
    FROM (SELECT row_no, pos, {taxonomy_group_sql("pos", POSITION_CORRECTIONS)} AS correction FROM drafts)
"""
