"""Reference SQL that reproduces `linking` exactly by joining all records with the same name."""

from draftroom.football import STANDARD_POSITION_GROUPS, STANDARD_POSITIONS
from draftroom.plans.careers_sql import CAREER_PROFILES
from draftroom.plans.positions_sql import taxonomy_group_sql

LINK_INPUTS = f"""
    WITH records(side, record_id, given, family, code, year, college, round) AS (
        SELECT 'combine', row_no, firstname, lastname, position, year, college, round
        FROM combine_results WHERE year BETWEEN 2005 AND 2013
        UNION ALL
        SELECT 'career', player_code, first_name, last_name, position, year, team_name, NULL
        FROM ({CAREER_PROFILES})
        WHERE first_name IS NOT NULL AND last_name IS NOT NULL AND position IS NOT NULL
    )
    SELECT side, record_id, replace(lower(given), '.', '') AS first_name,
           replace(lower(family), '.', '') AS last_name,
           rolled AS position, {taxonomy_group_sql("rolled", STANDARD_POSITION_GROUPS)} AS position_group, year,
           college, round
    FROM (SELECT *, {taxonomy_group_sql("code", STANDARD_POSITIONS)} AS rolled FROM records)
"""

WITH_LINKS = f"""
    WITH inputs AS ({LINK_INPUTS}),
    results AS (SELECT * FROM inputs WHERE side = 'combine'),
    careers AS (SELECT * FROM inputs WHERE side = 'career'),
    pairs AS (
        SELECT r.record_id AS row_no, c.record_id AS player_code,
               CASE WHEN r.position = c.position AND r.year = c.year + 1 THEN 1
                    WHEN r.round IS NULL THEN NULL
                    WHEN r.position_group = c.position_group AND r.year = c.year + 1 THEN 2
                    WHEN r.position = c.position AND r.year = c.year THEN 3
                    WHEN r.position_group = c.position_group THEN 4
                    WHEN r.year = c.year + 1 THEN 5
                    WHEN r.college = c.college THEN 6
                    ELSE 7 END AS pass_no,
               count(*) OVER (PARTITION BY r.record_id) AS n_namesakes
        FROM results r JOIN careers c ON c.first_name = r.first_name AND c.last_name = r.last_name
    ),
    decided AS (
        SELECT row_no, pass_no, n_namesakes, max(player_code) AS player_code,
               count(*) AS n_candidates
        FROM (SELECT * FROM pairs QUALIFY pass_no = min(pass_no) OVER (PARTITION BY row_no))
        GROUP BY row_no, pass_no, n_namesakes
    ),
    links AS (
        SELECT r.record_id AS row_no, r.round, d.* EXCLUDE (row_no),
               [1, 2, 3, 4, 5, 7, 6][d.pass_no] AS match_rule
        FROM results r LEFT JOIN decided d ON d.row_no = r.record_id
    )
"""

COMBINE_TO_CAREER_LINKS = (
    f"{WITH_LINKS} SELECT row_no, player_code, match_rule FROM links"
)

LINK_PASS_REPORT = f"""
    {WITH_LINKS}
    SELECT p.pass_no, p.match_rule,
           (SELECT count(*) FROM links l WHERE l.pass_no = p.pass_no) AS n_linked,
           (SELECT count(l.round) FROM links l WHERE l.pass_no <= p.pass_no) AS n_complete,
           (SELECT count(*) FROM links l WHERE coalesce(l.pass_no, 8) > p.pass_no) AS n_open
    FROM (VALUES (1, 1), (2, 2), (3, 3), (4, 4), (5, 5), (6, 7), (7, 6)) p(pass_no, match_rule)
"""

LINK_LEFTOVERS = f"""
    {WITH_LINKS},
    leftovers AS (
        SELECT side, record_id, first_name, last_name, year,
               (SELECT count(*) FROM inputs o
                WHERE o.side <> i.side AND o.first_name = i.first_name
                    AND o.last_name = i.last_name) AS n_namesakes
        FROM inputs i
        WHERE CASE side WHEN 'combine' THEN record_id NOT IN (SELECT row_no FROM decided)
                        ELSE record_id NOT IN (SELECT player_code FROM decided) END
    )
    SELECT *, CASE WHEN first_name IS NULL OR last_name IS NULL THEN 'no_name'
                   WHEN n_namesakes = 0 THEN 'no_namesake' ELSE 'not_chosen' END AS reason
    FROM leftovers
"""

AMBIGUOUS_LINKS = f"""
    {WITH_LINKS}
    SELECT row_no, player_code, match_rule, n_candidates, n_namesakes,
           count(*) OVER (PARTITION BY player_code) AS n_claims
    FROM links
    WHERE player_code IS NOT NULL
    QUALIFY n_candidates > 1 OR n_claims > 1
"""
