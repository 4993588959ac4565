"""Reference SQL for the `prospects` queries."""

from draftroom.football import COLLEGE_METRICS, MEASUREMENTS, MODEL_METRICS
from draftroom.sources.schemas import BY_TABLE

NAN_TO_NULL = "IF(isnan({0}), NULL, {0})"


def each(template: str, names) -> str:
    """Format `template` with each name and join the results into a SELECT list."""
    return ", ".join(template.format(name) for name in names)


def cleaned(table: str) -> str:
    """Return SQL that reads a source table, converting NaN, empty strings and 'NA' to null."""
    templates = {
        "string": "nullif(nullif({0}, ''), 'NA') AS {0}",
        "double": NAN_TO_NULL + " AS {0}",
    }
    columns = (
        templates.get(dtype, "{0}").format(f'"{name}"')
        for name, dtype in BY_TABLE[table].items()
    )
    return f"SELECT {', '.join(columns)} FROM {table}"


def keyed(table: str) -> str:
    """Return SQL that adds `player_key` to the cleaned draft or combine rows."""
    return f"""
        SELECT row_no, coalesce(url, player || '-' || year) AS player_key, * EXCLUDE (row_no)
        FROM ({cleaned(table)})
    """


def first_measurements(condition: str = "true") -> str:
    """Return SQL that filters combine rows by `condition` and keeps the first per player."""
    return f"""
        SELECT player_key, * EXCLUDE (player_key), 1 AS combine_participant
        FROM ({keyed("combines")})
        WHERE player_key IS NOT NULL AND ({condition})
        QUALIFY row_no = min(row_no) OVER (PARTITION BY player_key)
    """


def prospects(condition: str = "true") -> str:
    """Return SQL that builds the prospect table from draft and combine rows matching `condition`."""
    return f"""
        SELECT coalesce('d' || d.row_no, 'c' || c.row_no) AS prospect_id,
               coalesce(d.player_key, c.player_key) AS player_key,
               coalesce(d.year, c.year) AS year,
               coalesce(d.round, 8) AS round,
               coalesce(d.pick, 0) AS pick,
               coalesce(d.team, 'Unknown') AS team,
               {each("coalesce(d.{0}, c.{0}) AS {0}", ["player", "college", "pos"])},
               try_cast(trunc(d.age) AS INTEGER) AS age,
               {each("c.{0}", MEASUREMENTS)},
               coalesce(c.combine_participant, 0) AS combine_participant,
               {each("coalesce(s.{0}, 0) AS {0}", MODEL_METRICS)}
        FROM (SELECT * FROM ({keyed("drafts")}) WHERE player_key IS NOT NULL AND ({condition})) d
        FULL JOIN ({first_measurements(condition)}) c ON c.player_key = d.player_key
        LEFT JOIN ({WIDE_COLLEGE_STATS}) s ON s.player_key = coalesce(d.player_key, c.player_key)
        WHERE coalesce(d.pos, c.pos) IS NOT NULL
    """


KEYED_DRAFTS = keyed("drafts")

FIRST_MEASUREMENTS = first_measurements()

_PIVOT_MAX = "coalesce(max(value) FILTER (replace(stat, '.', '_') = '{0}'), 0) AS {0}"

WIDE_COLLEGE_STATS = f"""
    SELECT url AS player_key,
           {each(_PIVOT_MAX, COLLEGE_METRICS)}
    FROM ({cleaned("college_stats")})
    WHERE url IS NOT NULL AND stat IS NOT NULL
    GROUP BY url
"""

PROSPECT_TABLE = prospects()
