"""Reference SQL for the `publishing` query, computed directly from the source tables."""

from draftroom.plans.careers_sql import (
    CAREER_PROFILES,
    CAREER_TOTALS,
    LATEST_PLAYER_INFO,
)
from draftroom.plans.players_sql import PLAYERS_FINAL

_TABLES = {
    "player_career_stats": CAREER_TOTALS,
    "player_info": f"SELECT * EXCLUDE (year, class_rank) FROM ({LATEST_PLAYER_INFO})",
    "player_stats_combined": CAREER_PROFILES,
    "players_final": PLAYERS_FINAL,
}


def _column_totals_sql(table: str, rows: str) -> str:
    return f"""
        SELECT '{table}' AS table_name, column_name, (SELECT count(*) FROM ({rows})) AS n_rows,
               count(cell) FILTER (is_text OR isfinite(number)) AS n_values,
               sum(number) FILTER (NOT is_text AND isfinite(number)) AS total,
               IF(is_text, coalesce(sum(length(cell)), 0), NULL)::BIGINT AS n_chars
        FROM (SELECT column_name, column_type = 'VARCHAR' AS is_text FROM (DESCRIBE ({rows})))
        LEFT JOIN (
            SELECT *, try_cast(cell AS DOUBLE) AS number FROM (
                UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM ({rows}))
                ON COLUMNS(*) INTO NAME column_name VALUE cell
            )
        ) USING (column_name)
        GROUP BY column_name, is_text
    """


PUBLISHED_COLUMN_TOTALS = " UNION ALL ".join(
    map(_column_totals_sql, _TABLES, _TABLES.values())
)
