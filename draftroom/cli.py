"""Command-line interface: `python -m draftroom <command> --help`.

Each function in `_COMMANDS` is a command, and its parameters after `spark` are its options.
"""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession

from draftroom import plans
from draftroom.models.deep_forests import Growth
from draftroom.models.forests import ForestSettings
from draftroom.plans import (
    careers,
    exploration,
    forecasting,
    players,
    prospects,
    scouting,
    staging,
)
from draftroom.plans.chosen_targets import forecast_columns
from draftroom.plans.database_copies import copy_tables
from draftroom.plans.deep_forecast import run_deep_forecast
from draftroom.plans.features import read_traits_from_folder
from draftroom.plans.ingestion import ingest_files
from draftroom.plans.linking import read_link_careers
from draftroom.plans.namesakes import store_merge
from draftroom.plans.publishing import publish_players
from draftroom.session import build_session
from draftroom.sources.database import Database
from draftroom.sources.store import StoredTable, store
from draftroom.sources.tables import resolve_table_path, read_tables
from draftroom.streaming import careers as career_streams
from draftroom.streaming import prospects as prospect_streams
from draftroom.streaming.runner import Pace

_STREAMING_TABLES = (
    "career_totals",
    "senior_entries",
    "combine_links",
    "first_combines",
    "college_stat_max",
    "merged_prospects",
    "combine_scores",
)

_REQUIRED = inspect.Parameter.empty

# argparse settings for each command parameter. Parameters without a default are required.
_OPTIONS = {
    "name": {"help": "the query to run; the command list-queries shows them"},
    "table": {"choices": _STREAMING_TABLES, "help": "the table to keep current"},
    "data": {"help": "folder of source tables"},
    "source": {"help": "folder of raw season files"},
    "arrivals": {
        "help": "folder with one subfolder of arriving Parquet files per source table"
    },
    "model": {"help": "target folder of an earlier train or forecast command"},
    "target": {"help": "folder that receives the stored tables"},
    "years": {"type": int, "nargs": "+"},
    "year": {"type": int},
    "before": {"type": int, "help": "first draft year to leave out"},
    "resume": {"action": "store_true", "help": "load only what is not stored yet"},
    "replace": {"action": "store_true", "help": "replace the table if it exists"},
    "split_by": {"help": "the only column by which tasks may share the reading"},
    "files": {
        "nargs": "+",
        "help": "CSV files, or folders of files that share a header",
    },
    "keys": {
        "nargs": "+",
        "help": "first_name, last_name, position, position_group, year, college",
    },
    "how": {"choices": ("inner", "left", "right", "outer")},
    "nulls_match": {
        "action": "store_true",
        "help": "let a missing key match a missing key",
    },
    "expand": {"action": "store_true", "help": "also store one row per matching pair"},
    "connections": {"type": int, "help": "most connections to the database at once"},
    "trees_per_crown": {
        "type": int,
        "help": "trees that share their top splits and a shuffle",
    },
    "sql_tables": {"nargs": "+"},
    "columns": {
        "nargs": "+",
        "help": "round, measurements or college metrics to predict",
    },
    "max_depth": {"type": int, "help": "levels of each tree, at most 30"},
    "leaf_size": {"type": int, "help": "fewest training rows in a leaf"},
    "trees": {"type": int},
    "task_memory_mb": {"type": int, "help": "a task's room for split statistics"},
    "keep_versions": {
        "type": int,
        "help": "for how many batches a version stays readable",
    },
    "test_share": {"type": float},
    "seed": {"type": int},
    "files_per_batch": {"type": int},
    "interval": {
        "help": "keep running and look for new files this often, such as '5 minutes'"
    },
}


def get_registered_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the queries listed in each `draftroom.plans` module's QUERIES, keyed by name."""
    modules = (
        importlib.import_module(module_info.name)
        for module_info in pkgutil.iter_modules(plans.__path__, "draftroom.plans.")
    )
    return {
        query.__name__: query
        for module in modules
        for query in getattr(module, "QUERIES", ())
    }


def query(spark: SparkSession, name: str, data: str, target: str) -> DataFrame:
    """Run a registered query and store its result."""
    query_fn = get_registered_queries().get(name)
    if query_fn is None:
        raise SystemExit(f"there is no query named {name}")
    kwargs = (
        {"target": target} if "target" in inspect.signature(query_fn).parameters else {}
    )
    return store(query_fn(spark, data, **kwargs), target, f"results/{name}")


def stage_seasons(
    spark: SparkSession,
    source: str,
    years: list[int],
    target: str,
    resume: bool = False,
) -> DataFrame:
    """Load yearly roster files and the team and conference files."""
    return staging.stage_seasons(spark, source, years, target, resume=resume)


def stage_games(
    spark: SparkSession, source: str, years: list[int], target: str
) -> DataFrame:
    """Load yearly game files."""
    return staging.stage_games(spark, source, years, target)


def stage_combine(
    spark: SparkSession, combine_file: str, draft_list: str, target: str
) -> DataFrame:
    """Load the combine file and the draft list."""
    return staging.stage_combine(spark, combine_file, draft_list, target)


def ingest(spark: SparkSession, files: list[str], target: str) -> DataFrame:
    """Load arbitrary CSV files with schema inference and store validation statistics."""
    return store(ingest_files(spark, files, target), target, "results/ingest_figures")


def to_database(
    spark: SparkSession, stored_table: str, sql_table: str, replace: bool = False
) -> None:
    """Copy a stored table into the configured SQL database."""
    df = StoredTable(spark, stored_table).read()
    Database.from_settings(spark).write(df, sql_table, replace=replace)


def from_database(
    spark: SparkSession, sql_table: str, target: str, split_by: str | None = None
) -> DataFrame:
    """Read a table from the configured SQL database and store it under the same name."""
    return store(
        Database.from_settings(spark).read(sql_table, split_by), target, sql_table
    )


def copy_database(spark: SparkSession, sql_tables: list[str], target: str) -> DataFrame:
    """Copy tables from the configured SQL database and store validation statistics."""
    stats_df = copy_tables(Database.from_settings(spark), sql_tables, target)
    return store(stats_df, target, "results/copy_figures")


def build_careers(
    spark: SparkSession, data: str, target: str, years: list[int] | None = None
) -> DataFrame:
    """Aggregate staged games and rosters into career profiles."""
    return careers.store_career_profiles(
        spark, careers.CareerSources.in_folder(spark, data), target, years
    )


def build_players(
    spark: SparkSession, combine_table: str, career_table: str, target: str
) -> DataFrame:
    """Link stored combine results to stored career profiles."""
    return players.store_players(spark, combine_table, career_table, target)


def merge_namesakes(
    spark: SparkSession,
    data: str,
    keys: list[str],
    target: str,
    how: str = "inner",
    nulls_match: bool = False,
    expand: bool = False,
) -> DataFrame:
    """Join combine results to careers on the given join keys, keeping every match."""
    return store_merge(
        spark, data, keys, target, how=how, nulls_match=nulls_match, expand=expand
    )


def publish(
    spark: SparkSession, data: str, connections: int = Database.connections
) -> DataFrame:
    """Build the four player tables and replace them in the configured SQL database."""
    database = replace(Database.from_settings(spark), connections=connections)
    sources = careers.CareerSources.in_folder(spark, data)
    return publish_players(
        database, sources, resolve_table_path(spark, data, "combine_results")
    )


def build_prospects(
    spark: SparkSession, drafts: str, combines: str, college_stats: str, target: str
) -> DataFrame:
    """Merge the three prospect sources."""
    return prospects.store_prospects(
        spark, prospects.ProspectSources(drafts, combines, college_stats), target
    )


def explore(
    spark: SparkSession, drafts: str, combines: str, college_stats: str, target: str
) -> DataFrame:
    """Profile the prospect sources and their merged table."""
    return exploration.write_source_report(
        spark, prospects.ProspectSources(drafts, combines, college_stats), target
    )


def forecast(
    spark: SparkSession,
    drafts: str,
    combines: str,
    college_stats: str,
    target: str,
    test_share: float = forecasting.TEST_SHARE,
    seed: int = forecasting.SEED,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Train, evaluate and save the draft round model."""
    sources = prospects.ProspectSources(drafts, combines, college_stats)
    return forecasting.run_forecast(spark, sources, target, test_share, seed, settings)


def forecast_deeply(
    spark: SparkSession,
    drafts: str,
    combines: str,
    college_stats: str,
    target: str,
    test_share: float = forecasting.TEST_SHARE,
    seed: int = forecasting.SEED,
    trees_per_crown: int = Growth.trees_per_crown,
) -> DataFrame:
    """Train and evaluate draft round random forests without a depth limit."""
    sources = prospects.ProspectSources(drafts, combines, college_stats)
    growth_settings = Growth(trees_per_crown=trees_per_crown)
    return run_deep_forecast(spark, sources, target, test_share, seed, growth_settings)


def predict(
    spark: SparkSession,
    drafts: str,
    combines: str,
    college_stats: str,
    columns: list[str],
    target: str,
    test_share: float = forecasting.TEST_SHARE,
    seed: int = forecasting.SEED,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Train and evaluate a random forest for the given columns and predict their missing values."""
    sources = prospects.ProspectSources(drafts, combines, college_stats)
    return forecast_columns(spark, sources, columns, target, test_share, seed, settings)


def scout(
    spark: SparkSession,
    data: str,
    target: str,
    test_share: float = forecasting.TEST_SHARE,
    seed: int = forecasting.SEED,
    settings: ForestSettings = scouting.SCOUTING_FOREST,
) -> DataFrame:
    """Estimate every college player's probability of being drafted."""
    sources = careers.CareerSources.in_folder(spark, data)
    combine_path = resolve_table_path(spark, data, "combine_results")
    return scouting.run_scouting(
        spark, sources, combine_path, target, test_share, seed, settings
    )


def train(
    spark: SparkSession,
    data: str,
    before: int,
    target: str,
    settings: ForestSettings = ForestSettings(),
) -> None:
    """Train and save the draft round model on all draft years before the given year."""
    traits = read_traits_from_folder(spark, data)
    forecasting.train_round_model(traits.filter(traits.year < before), settings).save(
        spark, target
    )


def score(
    spark: SparkSession, data: str, year: int, model: str, target: str
) -> DataFrame:
    """Rank one draft class with a saved draft round model."""
    traits = read_traits_from_folder(spark, data)
    return forecasting.rank_class(traits.filter(traits.year == year), model, target)


def stream(
    spark: SparkSession,
    table: str,
    arrivals: str,
    data: str,
    target: str,
    model: str | None = None,
    files_per_batch: int = Pace.files_per_batch,
    interval: str | None = None,
    keep_versions: int = Pace.keep_versions,
) -> DataFrame:
    """Incrementally update a table from incoming files.

    Static sources are read from --data.
    """
    options = Pace(files_per_batch, interval, keep_versions)
    drafts = f"{arrivals}/drafts"
    combines = f"{arrivals}/combines"
    match table:
        case "career_totals":
            return career_streams.track_career_totals(
                spark, f"{arrivals}/player_game_stats", target, options
            )
        case "senior_entries":
            teams, conferences = read_tables(spark, data, "teams", "conferences")
            return career_streams.track_player_info(
                spark, f"{arrivals}/rosters", teams, conferences, target, options
            )
        case "combine_links":
            careers_df = read_link_careers(spark, data)
            return career_streams.link_combine_stream(
                spark, f"{arrivals}/combine_results", careers_df, target, options
            )
        case "first_combines":
            return prospect_streams.track_first_combines(
                spark, combines, target, options
            )
        case "college_stat_max":
            return prospect_streams.track_college_stats(
                spark, f"{arrivals}/college_stats", target, options
            )
    metrics = prospects.read_model_metrics(
        spark, resolve_table_path(spark, data, "college_stats")
    )
    if table == "merged_prospects":
        return prospect_streams.track_prospects(
            spark, drafts, combines, metrics, target, options
        )
    return prospect_streams.score_combine_stream(
        spark, combines, metrics, model or target, target, options
    )


_COMMANDS = (
    query,
    stage_seasons,
    stage_games,
    stage_combine,
    ingest,
    to_database,
    from_database,
    copy_database,
    build_careers,
    build_players,
    merge_namesakes,
    publish,
    build_prospects,
    explore,
    forecast,
    forecast_deeply,
    predict,
    scout,
    train,
    score,
    stream,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show the first rows of its result."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    if command is None:
        for name, query_fn in sorted(get_registered_queries().items()):
            print(f"{name}: {_summary(query_fn)}")
        return
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("draftroom").setLevel(logging.INFO)
    forest_args = {
        name: options.pop(name) for name in asdict(ForestSettings()) if name in options
    }
    if forest_args:
        options["settings"] = ForestSettings(**forest_args)
    result = command(build_session(), **options)
    if result is not None:
        result.show(5)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="draftroom", description="College football scouting jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    list_parser = subparsers.add_parser(
        "list-queries", help="List the ready-made queries."
    )
    list_parser.set_defaults(command=None)
    for command in _COMMANDS:
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=_summary(command)
        )
        subparser.set_defaults(command=command)
        for name, default in _get_command_options(command).items():
            kwargs = (
                {"required": True} if default is _REQUIRED else {"default": default}
            )
            subparser.add_argument(
                f"--{name.replace('_', '-')}", **kwargs, **_OPTIONS.get(name, {})
            )
    return parser


def _get_command_options(command: Callable) -> dict:
    """Return a command's options and defaults, expanding `settings` into one option per field."""
    parameters = list(inspect.signature(command).parameters.values())[1:]
    defaults = {parameter.name: parameter.default for parameter in parameters}
    settings = defaults.pop("settings", None)
    return defaults | asdict(settings) if settings else defaults


def _summary(function: Callable) -> str:
    return function.__doc__.splitlines()[0]
