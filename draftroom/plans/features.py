"""Prospect features: height, position group, age bin, college tier and imputed measurements."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftroom.football import (
    AGE_BINS,
    AGE_THRESHOLDS,
    DRAFT_POSITION_GROUPS,
    MEASUREMENTS,
    MODEL_METRICS,
    UNDRAFTED,
    DEFAULT_AGE_BIN,
)
from draftroom.functions.categories import bin_by_thresholds, map_categories
from draftroom.functions.text import height_in_inches
from draftroom.functions.wide import all_not_null, expr_per_column
from draftroom.operators.cleaning import missing_to_null
from draftroom.operators.impute import (
    fill_from_groups,
    fill_rule_errors,
    fit_group_fill_values,
)
from draftroom.operators.joins import lookup
from draftroom.operators.rollup import group_moments
from draftroom.operators.tiers import (
    count_quartiles,
    frequency_scores,
    size_class,
    tier,
)
from draftroom.plans.prospects import (
    COMBINE_COLUMNS,
    DRAFT_COLUMNS,
    ProspectSources,
    build_prospects,
    read_prospects_without_metrics,
)
from draftroom.session import run_concurrently
from draftroom.sources.store import store
from draftroom.sources.tables import read_table
from draftroom.workspace import materialize, new_output_path

LOWEST_TIER = 4

# A prospect is complete when all of these columns are non-null. College metrics are never null.
_REQUIRED_COLUMNS = (
    "prospect_id",
    "player_key",
    *(name for name in DRAFT_COLUMNS if name != "age"),
    "position_group",
    "age_bin",
    "college_tier",
    *COMBINE_COLUMNS,
)


def with_traits(prospects: DataFrame) -> DataFrame:
    """Convert `height` to inches, and add `position_group` and `age_bin`."""
    return prospects.withColumns(
        {
            "height": height_in_inches("height").cast("double"),
            "position_group": map_categories("pos", DRAFT_POSITION_GROUPS),
            "age_bin": bin_by_thresholds(
                F.col("age"), AGE_THRESHOLDS, AGE_BINS, missing=DEFAULT_AGE_BIN
            ),
        }
    )


def fit_college_tiers(prospects: DataFrame) -> DataFrame:
    """Return each college's prospect and drafted counts and drafted-count quartile (1 is best)."""
    college_counts = materialize(
        prospects.filter("college IS NOT NULL")
        .groupBy("college")
        .agg(
            F.count("*").alias("n_prospects"),
            F.count_if(F.col("round") != UNDRAFTED).alias("n_drafted"),
        )
    )
    quartiles = count_quartiles(college_counts, "n_drafted")
    return college_counts.withColumn(
        "college_tier", tier(F.col("n_drafted"), quartiles)
    )


@dataclass(frozen=True)
class Completion:
    """Fitted lookup tables of college tiers and imputation values per position group.

    Imputed values are one standard deviation below the group mean, even for timed drills, where
    lower is better.
    """

    tiers: DataFrame
    fills: DataFrame

    @classmethod
    def learn(cls, traits: DataFrame) -> "Completion":
        tiers, fill_values = run_concurrently(
            traits.sparkSession,
            lambda: fit_college_tiers(traits).select("college", "college_tier"),
            lambda: fit_group_fill_values(traits, ["position_group"], MEASUREMENTS),
        )
        return cls(tiers, fill_values)

    def apply(self, traits: DataFrame) -> DataFrame:
        """Add `college_tier` (lowest for unseen colleges) and impute nulls where possible."""
        tier_or_default = F.when(
            F.isnotnull("college"), F.coalesce("college_tier", F.lit(LOWEST_TIER))
        )
        tiered = lookup(traits, self.tiers, ["college"]).withColumn(
            "college_tier", tier_or_default
        )
        return fill_from_groups(tiered, self.fills, ["position_group"])

    def complete_rows(self, traits: DataFrame) -> DataFrame:
        """Return the rows with no nulls in the required columns after `apply`."""
        return self.apply(traits).filter(all_not_null(_REQUIRED_COLUMNS))


def read_traits(spark: SparkSession, sources: ProspectSources) -> DataFrame:
    """Build the prospect table with traits, materialized because fitting takes multiple passes."""
    return materialize(with_traits(build_prospects(spark, sources)))


def read_traits_from_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Call `read_traits` on the sources in `data_dir`."""
    return read_traits(spark, ProspectSources.in_folder(spark, data_dir))


def feature_table(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Impute nulls with the position group's mean minus stddev and write the complete prospects."""
    traits = read_traits_from_folder(spark, data_dir)
    df = (
        Completion.learn(traits)
        .complete_rows(traits)
        .select(*_REQUIRED_COLUMNS, *MODEL_METRICS)
    )
    return store(df, target or new_output_path(spark, "features"), "feature_table")


def prospect_traits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each prospect's height in inches, position group and age bin."""
    traits = with_traits(read_prospects_without_metrics(spark, data_dir))
    return traits.selectExpr(
        "prospect_id", "int(height) AS inches", "position_group", "age_bin"
    )


def college_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin colleges into four tiers by their number of drafted players."""
    return fit_college_tiers(read_prospects_without_metrics(spark, data_dir))


def college_size_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each pick's college to a size class, or keep its name if its count is a high outlier."""
    picks = missing_to_null(
        read_table(spark, data_dir, "drafts").select("row_no", "college")
    )
    group = size_class(
        F.col("college"),
        F.col("zscore"),
        middle="Mid-sized School",
        small="Small School",
    )
    scored_df = lookup(picks, frequency_scores(picks, "college"), ["college"])
    return scored_df.select(
        "row_no", "college", "n_rows", "zscore", group.alias("college_group")
    )


def position_group_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, standard deviation and fill value of each measurement per position group."""
    traits = with_traits(read_prospects_without_metrics(spark, data_dir))
    moments = group_moments(traits, ["position_group"], MEASUREMENTS)
    return moments.withColumn("fill_value", F.expr("mean - deviation"))


def imputation_share_by_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the imputation rate and pre- and post-imputation means per round and measurement."""
    traits = materialize(with_traits(read_prospects_without_metrics(spark, data_dir)))
    with_observed = traits.select(
        "*", *expr_per_column(MEASUREMENTS, "{0}", "observed_{}")
    )
    imputed_df = Completion.learn(traits).complete_rows(with_observed)
    struct_exprs = (
        f"struct('{m}' AS measure, observed_{m} AS observed, {m} AS used)"
        for m in MEASUREMENTS
    )
    return (
        imputed_df.selectExpr("round", f"inline(array({', '.join(struct_exprs)}))")
        .groupBy("round", "measure")
        .agg(
            F.count("*").alias("n_rows"),
            F.expr("count_if(observed IS NULL) AS n_filled"),
            F.expr("count_if(observed IS NULL) / count(*) AS filled_share"),
            F.avg("observed").alias("observed_mean"),
            F.avg("used").alias("overall_mean"),
        )
    )


def imputation_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the error of imputing with the position group's mean, mean minus stddev, or median."""
    traits = with_traits(read_prospects_without_metrics(spark, data_dir))
    measurements = materialize(traits.select("position_group", *MEASUREMENTS))
    return fill_rule_errors(measurements, ["position_group"], MEASUREMENTS)


QUERIES = (
    feature_table,
    prospect_traits,
    college_tiers,
    college_size_rollup,
    position_group_moments,
    imputation_share_by_round,
    imputation_error,
)
