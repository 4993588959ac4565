"""Source schemas: the columns that jobs read and their Spark SQL types."""

from collections.abc import Mapping

from draftroom.football import DRILLS, GAME_MEASURES, HALVED_MEASURES
from draftroom.functions.wide import quoted

Schema = Mapping[str, str]

# A row's position in its source file. Jobs order by it when selecting the first or last row.
ROW_NO = "row_no"

DRAFTS = {
    ROW_NO: "bigint",
    **dict.fromkeys(("year", "round", "pick"), "int"),
    **dict.fromkeys(("team", "player", "college", "pos"), "string"),
    "age": "double",
    "url": "string",
}

COMBINES = {
    ROW_NO: "bigint",
    "year": "int",
    **dict.fromkeys(("player", "pos", "college", "height"), "string"),
    **dict.fromkeys(("weight", *DRILLS), "double"),
    "url": "string",
}

COLLEGE_STATS = {"url": "string", "stat": "string", "value": "double"}

PLAYER_GAME_STATS = {
    "player_code": "bigint",
    "game_code": "bigint",
    "year": "int",
    **{
        measure: "double" if measure in HALVED_MEASURES else "int"
        for measure in GAME_MEASURES
    },
}

ROSTERS = {
    ROW_NO: "bigint",
    "year": "int",
    "player_code": "bigint",
    "team_code": "bigint",
    **dict.fromkeys(
        ("first_name", "last_name", "uniform_number", "class", "position"), "string"
    ),
    "height": "double",
    "weight": "double",
    **dict.fromkeys(
        ("home_town", "home_state", "home_country", "last_school"), "string"
    ),
}

COMBINE_RESULTS = {
    ROW_NO: "bigint",
    "year": "int",
    **dict.fromkeys(("name", "firstname", "lastname", "position"), "string"),
    "heightfeet": "int",
    **dict.fromkeys(
        ("heightinches", "heightinchestotal", "weight", "arms", "hands"), "double"
    ),
    **dict.fromkeys(
        ("fortyyd", "twentyyd", "tenyd", "twentyss", "threecone"), "double"
    ),
    **dict.fromkeys(("vertical", "broad", "bench"), "double"),
    "round": "int",
    "college": "string",
    "pick": "string",
    "pickround": "int",
    "picktotal": "int",
    "testscore": "double",
    "scoutgrade": "double",
    "unnamed_26": "string",
    "unnamed_27": "string",
}

DRAFT_ROUND_LINES = {ROW_NO: "bigint", "line": "string"}

TEAMS = {"team_code": "bigint", "name": "string", "conference_code": "bigint"}

CONFERENCES = {"conference_code": "bigint", "name": "string"}

BY_TABLE: Mapping[str, Schema] = {
    "drafts": DRAFTS,
    "combines": COMBINES,
    "college_stats": COLLEGE_STATS,
    "player_game_stats": PLAYER_GAME_STATS,
    "rosters": ROSTERS,
    "combine_results": COMBINE_RESULTS,
    "draft_round_lines": DRAFT_ROUND_LINES,
    "teams": TEAMS,
    "conferences": CONFERENCES,
}

# Maps source column names to their names in staged tables, where they differ.
STAGED_NAMES = {ROW_NO: "row_index", "firstname": "first_name", "lastname": "last_name"}


def drop_fields(schema: Schema, *names: str) -> Schema:
    """Return `schema` without the named columns."""
    return {name: dtype for name, dtype in schema.items() if name not in names}


def to_ddl(schema: Schema) -> str:
    """Format `schema` as a DDL string for Spark's readers."""
    return ", ".join(f"{quoted(name)} {dtype}" for name, dtype in schema.items())
