"""Reference SQL for the `quality` queries."""

from draftroom.football import COLLEGE_METRICS
from draftroom.plans.prospects_sql import cleaned, each, keyed

SOURCE_CHECKS = f"""
    SELECT 'draft_no_key' AS check_name, count(*) AS n_rows,
           count(*) - count(player_key) AS n_failed
    FROM ({keyed("drafts")})
    UNION ALL
    SELECT 'draft_repeated_key', count(*), count(player_key) - count(DISTINCT player_key)
    FROM ({keyed("drafts")})
    UNION ALL
    SELECT 'combine_repeated_key', count(*), count(player_key) - count(DISTINCT player_key)
    FROM ({keyed("combines")})
    UNION ALL
    SELECT 'roster_incomplete', count(*), count(*) - count(first_name || last_name || position)
    FROM rosters
    UNION ALL
    SELECT 'roster_unknown_team', count(*), count(*) - count(t.team_code)
    FROM rosters r LEFT JOIN teams t ON t.team_code = r.team_code
    UNION ALL
    SELECT 'team_unknown_conference', count(*), count(*) - count(c.conference_code)
    FROM teams t LEFT JOIN conferences c ON c.conference_code = t.conference_code
    UNION ALL
    SELECT 'game_unknown_player', count(*),
           count(*) FILTER (player_code NOT IN (SELECT player_code FROM rosters))
    FROM player_game_stats
    UNION ALL
    SELECT 'game_repeated_row', count(*),
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM player_game_stats))
    FROM player_game_stats
"""

_SOURCES = ("drafts", "combines", "stats")

SOURCE_OVERLAP = f"""
    SELECT player_key,
           {each("bool_or(source = '{0}')::INTEGER AS in_{0}", _SOURCES)},
           {each("count(*) FILTER (source = '{0}') AS n_{0}", _SOURCES)}
    FROM (
        SELECT player_key, 'drafts' AS source FROM ({keyed("drafts")})
        UNION ALL SELECT player_key, 'combines' FROM ({keyed("combines")})
        UNION ALL SELECT url, 'stats' FROM ({cleaned("college_stats")})
    )
    WHERE player_key IS NOT NULL
    GROUP BY player_key
"""

COLLEGE_METRIC_COVERAGE = f"""
    SELECT metric, metric IN {COLLEGE_METRICS} AS usual, count(*) AS n_players,
           count(*) FILTER (n_different > 1) AS n_conflicts
    FROM (
        SELECT url, replace(stat, '.', '_') AS metric, count(DISTINCT value) AS n_different
        FROM ({cleaned("college_stats")}) WHERE url IS NOT NULL AND stat IS NOT NULL GROUP BY ALL
    )
    GROUP BY metric
"""

IDENTITY_CLUSTERS = f"""
    WITH RECURSIVE records AS (
        SELECT 'd' || row_no AS record_id, url, year, replace(lower(player), '.', '') AS name
        FROM ({cleaned("drafts")})
        UNION ALL
        SELECT 'c' || row_no, url, year, replace(lower(player), '.', '')
        FROM ({cleaned("combines")})
    ),
    connections AS (
        SELECT a.record_id AS here, b.record_id AS there FROM records a JOIN records b USING (url)
        UNION
        SELECT a.record_id, b.record_id FROM records a JOIN records b USING (year, name)
    ),
    reachable(record_id, other) AS (
        SELECT record_id, record_id FROM records
        UNION
        SELECT record_id, there FROM reachable JOIN connections ON here = other
    ),
    members AS (SELECT record_id, min(other) AS cluster_id FROM reachable GROUP BY record_id)
    SELECT record_id, cluster_id,
           count(*) OVER (PARTITION BY cluster_id) AS n_records,
           count(DISTINCT url) OVER (PARTITION BY cluster_id) AS n_urls
    FROM members JOIN records USING (record_id)
"""
