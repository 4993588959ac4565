"""Incrementally update stored tables, writing only the changed rows."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftroom.football import MEASUREMENTS
from draftroom.functions.wide import all_not_null
from draftroom.operators.dedup import keep_last
from draftroom.operators.joins import diff_tables, matched, patch_cells
from draftroom.operators.reshape import union_by_name
from draftroom.plans.prospects import (
    first_measurements,
    merge_prospects,
    read_keyed_rows,
    read_model_metrics,
    with_player_key,
)
from draftroom.session import run_concurrently
from draftroom.sources.buckets import (
    collect_bucket_ids,
    filter_by_buckets,
    build_key_filter,
    sifted,
)
from draftroom.sources.clustered import ClusteredTable
from draftroom.sources.store import StoredTable
from draftroom.sources.tables import resolve_table_path, read_table
from draftroom.workspace import materialize, materialized, new_output_path


class ProspectStore:
    """A stored prospect table that merges draft and combine rows in any order and batch size.

    Prospect rows do not record the source of each value, so the source rows are stored as well and
    used to rebuild the players affected by a merge. All three tables are bucketed by player key,
    so a merge reads few unrelated rows. For large merges, a bitmap key filter drops unaffected
    players before the shuffles.
    """

    def __init__(
        self, spark: SparkSession, target: str, keep_versions: int | None = None
    ):
        self._spark = spark
        make_table = partial(
            StoredTable, spark, bucket_by="player_key", keep_versions=keep_versions
        )
        self._drafts = make_table(f"{target}/merged_drafts")
        self._combines = make_table(f"{target}/merged_combines")
        self.table = make_table(f"{target}/merged_prospects")

    def merge(
        self,
        drafts: DataFrame,
        combines: DataFrame,
        metrics: DataFrame,
        batch: int | None = None,
    ) -> DataFrame:
        """Merge draft and combine rows by `player_key` and return the updated table.

        Rows are identified by `row_no`, which must be unique within a source across all merges.
        This makes the merge idempotent, so retries and accidental replays are safe. A replay with
        the same `batch` number also skips appending the source rows.
        """
        drafts, combines = (
            df.filter("player_key IS NOT NULL") for df in (drafts, combines)
        )
        all_drafts, all_combines = run_concurrently(
            self._spark,
            partial(self._drafts.append, drafts, batch=batch),
            partial(self._combines.append, combines, batch=batch),
        )
        if not self.table.exists():
            return self.table.create(
                _rebuild_prospects(all_drafts, all_combines, metrics)
            )

        with materialized(
            union_by_name(drafts, combines).select("player_key")
        ) as batch_keys:
            buckets = collect_bucket_ids(batch_keys, "player_key")
            prefilter = partial(
                sifted,
                sieve=build_key_filter(batch_keys, "player_key"),
                key="player_key",
            )
            tables = (self.table, self._drafts, self._combines)
            stored_df, *sources = (table.read(buckets, prefilter) for table in tables)
            rebuilt_df = _rebuild_prospects(
                *sources, prefilter(filter_by_buckets(metrics, buckets))
            )
            diff_df = diff_tables(stored_df, rebuilt_df, ["prospect_id"])
            # Key filter false positives can differ only by new metrics and are left unchanged.
            is_update = F.col("change") == "update"
            updates = matched(diff_df.filter(is_update), batch_keys, ["player_key"])
            return self._apply(union_by_name(diff_df.filter(~is_update), updates))

    def _apply(self, diff_df: DataFrame) -> DataFrame:
        is_delete = F.col("change") == "delete"
        with materialized(diff_df.filter("change <> 'same'")) as changes:
            if changes.isEmpty():
                return self.table.read()
            upserts = changes.filter(~is_delete).drop("change")
            return self.table.upsert(
                upserts, ["prospect_id"], deletes=changes.filter(is_delete)
            )


def _rebuild_prospects(
    drafts: DataFrame, combines: DataFrame, metrics: DataFrame
) -> DataFrame:
    return merge_prospects(drafts.distinct(), first_measurements(combines), metrics)


def refresh_prospect_table(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge the latest year into the earlier years and return each prospect's change type."""
    sources = read_keyed_rows(spark, data_dir)
    metrics = materialize(
        read_model_metrics(spark, resolve_table_path(spark, data_dir, "college_stats"))
    )
    latest_year = union_by_name(*sources).agg(F.max("year")).first()[0]
    is_new = F.coalesce(F.col("year") == F.lit(latest_year), F.lit(False))

    prospect_store = ProspectStore(spark, target or new_output_path(spark, "prospects"))
    before_df = prospect_store.merge(*(df.filter(~is_new) for df in sources), metrics)
    after_df = prospect_store.merge(*(df.filter(is_new) for df in sources), metrics)
    return diff_tables(before_df, after_df, ["prospect_id"]).select(
        "prospect_id",
        "change",
        "player_key",
        "year",
        "round",
        "combine_participant",
        "weight",
    )


def store_measurements(combines: DataFrame, table: StoredTable) -> DataFrame:
    """Store the first `combines` row per `player_key` as the baseline for `apply_retests`."""
    return table.replace(
        first_measurements(combines).selectExpr(
            "player_key",
            "row_no",
            "bigint(NULL) AS patch_row_no",
            *MEASUREMENTS,
            "0 AS n_changed",
        )
    )


def apply_retests(combines: DataFrame, table: StoredTable) -> DataFrame:
    """Update stored measurements from each player's latest retest with non-null height and weight.

    Drills missing from the retest keep their stored values, and retests that were already applied
    are skipped. A `ClusteredTable` is updated without shuffling its stored rows.
    """
    complete_df = combines.filter(all_not_null(["player_key", "height", "weight"]))
    latest_df = keep_last(complete_df, ["player_key"], ["row_no"])
    retests = latest_df.selectExpr("player_key", "row_no AS retest", *MEASUREMENTS)
    patched_df = (
        patch_cells(table.read(), retests, ["player_key"], MEASUREMENTS, in_place=True)
        .filter("retest > coalesce(patch_row_no, row_no)")
        .withColumn("patch_row_no", F.col("retest"))
        .drop("retest")
    )
    return table.upsert(patched_df, ["player_key"])


def patch_combine_retests(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Store each player's first measurements and apply their latest complete retest."""
    combines = with_player_key(read_table(spark, data_dir, "combines"))
    path = f"{target or new_output_path(spark, 'retests')}/combine_measurements"
    table = ClusteredTable(spark, path, ["player_key"])
    store_measurements(combines, table)
    return apply_retests(combines, table)


QUERIES = (refresh_prospect_table, patch_combine_retests)
