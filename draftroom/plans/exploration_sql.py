"""SQL equivalents of the queries in `exploration`."""

from collections.abc import Sequence

from draftroom.football import GAME_MEASURES
from draftroom.plans.careers_sql import GAMES
from draftroom.plans.exploration import (
    DRAFT_RESULTS,
    HISTOGRAM_COLUMNS,
    NUMERIC_FEATURES,
    ROSTER_CATEGORIES,
)
from draftroom.plans.prospects_sql import (
    FIRST_MEASUREMENTS,
    KEYED_DRAFTS,
    PROSPECT_TABLE,
    WIDE_COLLEGE_STATS,
    each,
)


def _profile_sql(dataset: str, query: str) -> str:
    return f"""
        SELECT '{dataset}' AS dataset, column_name,
               CASE column_type WHEN 'VARCHAR' THEN 'text' WHEN 'DOUBLE' THEN 'float'
                   ELSE 'integer' END AS kind,
               n_rows - n_values AS n_nulls, n_rows
        FROM (
            UNPIVOT (SELECT count(*) AS n_rows, count(COLUMNS(*)) FROM ({query}))
            ON COLUMNS(* EXCLUDE (n_rows)) INTO NAME column_name VALUE n_values
        )
        JOIN (DESCRIBE {query}) USING (column_name)
    """


def _correlations_sql(query: str, columns: Sequence[str]) -> str:
    names = f"[{each('{0!r}', columns)}]"
    return f"""
        WITH cells AS (
            SELECT unnest({names}) AS column_a, unnest(numbers) AS a, numbers
            FROM (SELECT [{each("{0}::DOUBLE", columns)}] AS numbers FROM ({query})
                  UNION ALL SELECT NULL)
        ),
        pairs AS (SELECT column_a, a, unnest({names}) AS column_b, unnest(numbers) AS b FROM cells)
        SELECT column_a, column_b, count(a + b) AS n_rows,
               CASE WHEN min(a + 0 * b) < max(a + 0 * b) AND min(b + 0 * a) < max(b + 0 * a)
                    THEN corr(a, b) END AS corr
        FROM pairs
        GROUP BY column_a, column_b
    """


SOURCE_PROFILES = f"""
    SELECT *,
           count(*) OVER (PARTITION BY dataset)::INTEGER AS n_columns,
           count(*) OVER (PARTITION BY dataset, kind)::INTEGER AS n_same_kind,
           sum(n_nulls) OVER (PARTITION BY dataset)::BIGINT AS total_nulls
    FROM (
        {_profile_sql("load_drafts", KEYED_DRAFTS)}
        UNION ALL {_profile_sql("load_combines", FIRST_MEASUREMENTS)}
        UNION ALL {_profile_sql("load_college_stats", WIDE_COLLEGE_STATS)}
        UNION ALL {_profile_sql("prospect_table", PROSPECT_TABLE)}
    )
"""

CORRELATION_MATRIX = _correlations_sql(
    PROSPECT_TABLE, [*DRAFT_RESULTS, *NUMERIC_FEATURES]
)

TOP_CORRELATED_PAIRS = f"""
    SELECT row_number() OVER (ORDER BY strength DESC, pair)::INTEGER AS place, pair, strength
    FROM (
        SELECT column_a || '-' || column_b AS pair, round(abs(corr), 9) AS strength
        FROM ({CORRELATION_MATRIX})
        WHERE column_a <> column_b AND column_a NOT IN {DRAFT_RESULTS}
            AND column_b NOT IN {DRAFT_RESULTS}
    )
    WHERE strength > 0.5 AND strength < 1
    QUALIFY place <= 5
"""

GAME_STAT_CORRELATIONS = f"""
    SELECT column_a AS measure_a, column_b AS measure_b, n_rows, corr
    FROM ({_correlations_sql(GAMES, GAME_MEASURES)})
    WHERE column_a < column_b
"""

PROSPECT_HISTOGRAMS = f"""
    WITH cells AS (
        FROM (SELECT {each("{0}::DOUBLE AS {0}", HISTOGRAM_COLUMNS)} FROM ({PROSPECT_TABLE}))
        UNPIVOT (x FOR column_name IN ({each("{0}", HISTOGRAM_COLUMNS)}))
    ),
    bins AS (
        SELECT column_name, count(*) AS total, unnest(range(1, 9))::INTEGER AS bin,
               min(x) - IF(min(x) = max(x), 0.5, 0) AS lo,
               max(x) + IF(min(x) = max(x), 0.5, 0) AS hi
        FROM cells GROUP BY column_name
    )
    SELECT b.column_name, bin, lo + (bin - 1) * (hi - lo) / 8 AS bin_start,
           lo + bin * (hi - lo) / 8 AS bin_end,
           count(x) AS n_rows, count(x) / (total * (hi - lo) / 8) AS density
    FROM bins b
    LEFT JOIN cells c
        ON c.column_name = b.column_name AND least(1 + floor(8 * (x - lo) / (hi - lo)), 8) = bin
    GROUP BY b.column_name, bin, lo, hi, total
"""

VALUE_COUNTS = f"""
    SELECT column_name, value, count(*) AS n_rows,
           row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) AS place
    FROM rosters UNPIVOT (value FOR column_name IN ({each('"{0}"', ROSTER_CATEGORIES)}))
    GROUP BY column_name, value
"""
