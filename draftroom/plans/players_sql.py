"""Reference SQL for the `players` queries."""

from draftroom.football import SIDES_OF_BALL
from draftroom.plans.careers_sql import CAREER_PROFILES, CAREER_RATIOS
from draftroom.plans.linking_sql import WITH_LINKS
from draftroom.plans.players import COMBINE_MEASUREMENTS, KEPT_MEASURES
from draftroom.plans.positions_sql import taxonomy_group_sql
from draftroom.plans.prospects_sql import NAN_TO_NULL, each

_RESULTS = f"""
    SELECT row_no, college, round,
           {each(NAN_TO_NULL + " AS {0}", ["heightinchestotal", "weight", *COMBINE_MEASUREMENTS])}
    FROM combine_results
"""

PLAYERS_FINAL = f"""
    {WITH_LINKS},
    people AS (
        SELECT l.row_no, l.player_code, first_name, last_name, position, year, position_group
        FROM links l JOIN results r ON r.record_id = l.row_no
        UNION ALL
        SELECT NULL, record_id, first_name, last_name, position, year + 1, position_group
        FROM careers WHERE record_id NOT IN (SELECT player_code FROM decided)
    ),
    kept AS (
        SELECT * FROM people
        QUALIFY row_number() OVER (
            PARTITION BY first_name, last_name, position, year
            ORDER BY row_no DESC NULLS LAST, player_code DESC NULLS LAST
        ) = 1
    )
    SELECT k.* EXCLUDE (position_group),
           {taxonomy_group_sql("k.position_group", SIDES_OF_BALL)} AS side_of_ball,
           coalesce(p.team_name, c.college) AS college, p.conference, p.class,
           coalesce({NAN_TO_NULL.format("p.height")}, c.heightinchestotal) AS height,
           coalesce(c.weight, {NAN_TO_NULL.format("p.weight")}) AS weight,
           c.round, {each("c.{0}", COMBINE_MEASUREMENTS)}, {each("p.{0}", KEPT_MEASURES)},
           ratios.* EXCLUDE (player_code)
    FROM kept k
    LEFT JOIN ({_RESULTS}) c ON c.row_no = k.row_no
    LEFT JOIN ({CAREER_PROFILES}) p ON p.player_code = k.player_code
    LEFT JOIN ({CAREER_RATIOS}) ratios ON ratios.player_code = k.player_code
"""

DRAFT_RATE_BY_CONFERENCE = f"""
    SELECT conference, side_of_ball, count(*) AS n_players, count(row_no) AS n_measured,
           count(*) FILTER (round BETWEEN 1 AND 7) AS n_drafted,
           n_drafted / n_players AS draft_rate,
           avg(round) FILTER (round BETWEEN 1 AND 7) AS mean_round
    FROM ({PLAYERS_FINAL})
    WHERE conference IS NOT NULL AND side_of_ball IS NOT NULL
    GROUP BY conference, side_of_ball
"""

LINK_AGREEMENT_BY_RULE = f"""
    {WITH_LINKS}
    SELECT match_rule, count(*) AS n_links,
           avg({NAN_TO_NULL.format("abs(c.heightinchestotal - p.height)")}) AS mean_height_gap,
           avg({NAN_TO_NULL.format("abs(c.weight - p.weight)")}) AS mean_weight_gap
    FROM links JOIN combine_results c USING (row_no) JOIN ({CAREER_PROFILES}) p USING (player_code)
    GROUP BY match_rule
"""
