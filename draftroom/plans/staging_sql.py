"""Reference SQL for the queries in `staging`."""

from draftroom.plans.prospects_sql import NAN_TO_NULL, each

_RECORD_PATTERN = "^" + ",".join(['("(?:[^"]|"")*"|[^",]*)'] * 6) + "$"
_IS_NUMBER = "regexp_full_match(fields[{0}], ' *[0-9]{{1,9}} *')"

PARSED_DRAFT_LIST = f"""
    WITH split AS (
        SELECT row_no, regexp_matches(line, '{_RECORD_PATTERN}') AS well_shaped,
               list_transform(
                   [{each(f"regexp_extract(line, '{_RECORD_PATTERN}', {{0}})", range(1, 7))}],
                   lambda f:
                       nullif(nullif(IF(f LIKE '"%', replace(f[2:-2], '""', '"'), f), ''), 'NA')
               ) AS fields
        FROM draft_round_lines
        WHERE line NOT IN ('', 'Year,Name,Position,College,Round,Pick')
    ),
    checked AS (
        SELECT row_no, fields,
               CASE WHEN NOT well_shaped THEN 'bad_shape'
                    WHEN false IN ({each(_IS_NUMBER, (1, 5, 6))})
                    THEN 'bad_number'
                    ELSE 'ok' END AS status
        FROM split
    )
    SELECT row_no, status, row_number() OVER (ORDER BY row_no) - 1 AS row_index,
           fields[1]::INTEGER AS year, fields[2] AS name, fields[3] AS position,
           fields[4] AS college,
           fields[5]::INTEGER AS round, fields[6]::INTEGER AS pick
    FROM checked WHERE status = 'ok'
    UNION ALL BY NAME
    SELECT row_no, status FROM checked WHERE status <> 'ok'
"""

COVERED_COMBINE_RESULTS = f"""
    SELECT row_no, year, firstname, lastname, position, college, round,
           {each(NAN_TO_NULL + " AS {0}", ["heightinchestotal", "weight", "fortyyd"])}
    FROM combine_results
    WHERE year BETWEEN 2005 AND 2013
"""

DRAFT_BOARD = """
    SELECT row_no,
           row_number() OVER (
               ORDER BY year DESC NULLS LAST, round NULLS LAST, pick NULLS LAST, row_no) - 1
               AS board_index,
           year, round, pick, team, player
    FROM drafts
"""
