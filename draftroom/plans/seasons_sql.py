"""Reference SQL for the exact (non-approximate) queries in `seasons`."""

from draftroom.football import GAME_MEASURES
from draftroom.plans.careers_sql import GAMES, sums
from draftroom.plans.prospects_sql import each
from draftroom.plans.seasons import (
    CONFERENCE_MEASURES,
    HEADLINE_MEASURES,
    RUNNING_MEASURES,
)

SEASON_TOTALS = f"""
    SELECT player_code, year, count(*) AS n_rows, {sums(GAME_MEASURES)}
    FROM ({GAMES}) GROUP BY player_code, year
"""

CAREER_RUNNING_TOTALS = f"""
    SELECT season.player_code, season.year, count(DISTINCT game.year)::INTEGER AS season_no,
           {sums(RUNNING_MEASURES)}
    FROM (SELECT DISTINCT player_code, year FROM player_game_stats) season
    JOIN ({GAMES}) game ON game.player_code = season.player_code AND game.year <= season.year
    GROUP BY season.player_code, season.year
"""

SEASON_OVER_SEASON = f"""
    WITH seasons AS (
        SELECT player_code, year, rush_yard + pass_yard + rec_yards AS yards FROM ({SEASON_TOTALS})
    )
    SELECT coalesce(this.player_code, earlier.player_code) AS player_code,
           coalesce(this.year, earlier.year + 1) AS year,
           this.yards, earlier.yards AS previous_yards, this.yards - earlier.yards AS difference,
           CASE WHEN this.year IS NULL THEN 'gone' WHEN earlier.year IS NULL THEN 'new'
               ELSE 'both' END AS status
    FROM seasons this
    FULL JOIN seasons earlier
        ON earlier.player_code = this.player_code AND earlier.year = this.year - 1
"""

CONFERENCE_SEASON_TOTALS = f"""
    SELECT g.year, c.conference_code, c.name AS conference,
           count(*) AS n_rows, count(DISTINCT g.player_code) AS n_players,
           {sums(CONFERENCE_MEASURES)}
    FROM ({GAMES}) g
    LEFT JOIN (SELECT * FROM rosters
               QUALIFY row_no = max(row_no) OVER (PARTITION BY player_code, year)) r
           ON r.player_code = g.player_code AND r.year = g.year
    LEFT JOIN teams t ON t.team_code = r.team_code
    LEFT JOIN conferences c ON c.conference_code = t.conference_code
    GROUP BY g.year, c.conference_code, c.name
"""

SEASON_LEADERS = f"""
    SELECT year, measure,
           row_number() OVER (PARTITION BY year, measure ORDER BY total DESC, player_code)::INTEGER
               AS place,
           player_code, total
    FROM (SELECT player_code, year, {each("{0}::DOUBLE AS {0}", HEADLINE_MEASURES)}
          FROM ({SEASON_TOTALS}))
    UNPIVOT (total FOR measure IN ({each("{0}", HEADLINE_MEASURES)}))
    QUALIFY place <= 5
"""
