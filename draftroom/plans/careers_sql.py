"""Reference SQL for the `careers` queries."""

from draftroom.football import GAME_MEASURES, HALVED_MEASURES
from draftroom.plans.prospects_sql import cleaned, each

GAMES = cleaned("player_game_stats")


def sums(measures) -> str:
    """Build a select list that sums each measure, defaulting to 0 when there are no values."""
    return ", ".join(
        f"coalesce(sum({m}), 0)::{'DOUBLE' if m in HALVED_MEASURES else 'BIGINT'} AS {m}"
        for m in measures
    )


CAREER_TOTALS = f"""
    SELECT player_code, max(year) AS year, {sums(GAME_MEASURES)} FROM ({GAMES}) GROUP BY player_code
"""

LATEST_ROSTER_ENTRIES = """
    SELECT r.player_code, r.row_no, r.year,
           CASE r.class WHEN 'FR' THEN 1 WHEN 'SO' THEN 2 WHEN 'JR' THEN 3 WHEN 'SR' THEN 4 END
               AS class_rank,
           r.first_name, r.last_name, r.class, r.position, r.height, r.weight,
           r.home_town, r.home_state, r.home_country, r.last_school, t.name AS team_name,
           c.name AS conference
    FROM rosters r
    LEFT JOIN teams t ON t.team_code = r.team_code
    LEFT JOIN conferences c ON c.conference_code = t.conference_code
    QUALIFY row_number() OVER (
        PARTITION BY r.player_code ORDER BY class_rank DESC NULLS LAST, r.year DESC, r.row_no DESC
    ) = 1
"""

LATEST_PLAYER_INFO = f"SELECT * EXCLUDE (row_no) FROM ({LATEST_ROSTER_ENTRIES})"

CAREER_PROFILES = f"""
    SELECT info.* EXCLUDE (year, class_rank), totals.* EXCLUDE (player_code)
    FROM ({LATEST_PLAYER_INFO}) info
    JOIN ({CAREER_TOTALS}) totals ON totals.player_code = info.player_code
"""

CAREER_RATIOS = f"""
    SELECT player_code,
           pass_comp / nullif(pass_att, 0) AS pass_comp_percentage,
           field_goal_made / nullif(field_goal_att, 0) AS field_goal_percentage,
           off_xp_kick_made / nullif(off_xp_kick_att, 0) AS xp_percentage,
           rush_yard / nullif(rush_att, 0) AS rushing_ypc,
           rec_yards / nullif(rec, 0) AS receiving_ypc,
           pass_yard / nullif(pass_comp, 0) AS passing_ypc
    FROM ({CAREER_TOTALS})
"""

CAREER_STATS_LONG = f"""
    SELECT player_code, metric, player_code || '-' || metric AS label, value
    FROM (SELECT player_code, {each("{0}::DOUBLE AS {0}", GAME_MEASURES)} FROM ({CAREER_TOTALS}))
    UNPIVOT (value FOR metric IN ({each("{0}", GAME_MEASURES)}))
    WHERE value <> 0
"""
