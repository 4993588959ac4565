"""Preprocess imputed prospects for modeling: scaling, one-hot encoding and train/test split."""

import json
from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftroom.football import MEASUREMENTS, MODEL_METRICS
from draftroom.functions.categories import map_values
from draftroom.functions.wide import as_array, quoted
from draftroom.models.training import TrainingSet, training_set
from draftroom.operators.encoding import Encoder, Indicator
from draftroom.operators.reshape import union_by_name
from draftroom.operators.scaling import Scaler
from draftroom.operators.split import IS_TEST, IS_TRAIN, Split
from draftroom.plans.features import Completion, read_traits_from_folder
from draftroom.plans.prospects import read_prospects_without_metrics
from draftroom.session import run_concurrently
from draftroom.sources.locations import Location
from draftroom.sources.store import store
from draftroom.sources.versions import current_version_path, new_version
from draftroom.workspace import materialize, new_output_path

SCALED_COLUMNS = (*MEASUREMENTS, *MODEL_METRICS)
NUMERIC_FEATURES = (*MEASUREMENTS, "combine_participant", *MODEL_METRICS)

# Maps each one-hot encoded column to the prefix of its indicator columns.
ONE_HOT_PREFIXES = {"pos": "", "college_tier": "tier_", "age_bin": ""}

# Avoid target leakage: age comes from the draft pick, so a null age reveals an undrafted player.
ONE_HOT_PREFIXES_WITHOUT_AGE = {
    name: prefix for name, prefix in ONE_HOT_PREFIXES.items() if name != "age_bin"
}

TEST_SHARE = 0.35
SEED = 30


@dataclass(frozen=True)
class Preparation:
    """Fitted preprocessing pipeline that transforms prospects into model input."""

    completion: Completion
    scaler: Scaler
    encoder: Encoder

    @classmethod
    def learn(
        cls,
        completion: Completion,
        imputed_df: DataFrame,
        encoded: Mapping[str, str] = ONE_HOT_PREFIXES,
    ) -> "Preparation":
        """Fit the scaler and one-hot encoder on the rows imputed by `completion`."""
        scaler, encoder = run_concurrently(
            imputed_df.sparkSession,
            partial(Scaler.learn, imputed_df, SCALED_COLUMNS),
            partial(Encoder.learn, imputed_df, encoded),
        )
        return cls(completion, scaler, encoder)

    @property
    def features(self) -> list[str]:
        """Ordered feature names, excluding identifiers, year, pick, team and round."""
        return [*NUMERIC_FEATURES, *self.encoder.names()]

    def scale_and_encode(self, imputed_df: DataFrame) -> DataFrame:
        return self.encoder.apply(self.scaler.apply(imputed_df))

    def apply(self, traits: DataFrame) -> DataFrame:
        """Transform each prospect independently. Values that cannot be imputed stay null."""
        return self.scale_and_encode(self.completion.apply(traits))

    def save(self, path: str) -> None:
        """Write the fitted parameters and feature names to a new directory."""
        spark = self.completion.tiers.sparkSession
        run_concurrently(
            spark,
            partial(self.completion.tiers.write.parquet, f"{path}/tiers"),
            partial(self.completion.fills.write.parquet, f"{path}/fills"),
        )
        metadata = {
            "features": self.features,
            "moments": self.scaler.moments,
            "indicators": self.encoder.indicators,
        }
        Location(spark, f"{path}/features.json").publish_text(
            json.dumps(metadata, indent=1)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Preparation":
        tiers, fills = (
            spark.read.parquet(f"{path}/{table}") for table in ("tiers", "fills")
        )
        metadata = json.loads(Location(spark, f"{path}/features.json").read_text())
        indicators = [Indicator(*indicator) for indicator in metadata["indicators"]]
        return cls(
            Completion(tiers, fills), Scaler(metadata["moments"]), Encoder(indicators)
        )


@dataclass(frozen=True)
class ModelInput:
    """Preprocessed prospect `rows` (ID, round, features, `split`) and their fitted pipeline."""

    preparation: Preparation
    rows: DataFrame

    @classmethod
    def build(
        cls,
        traits: DataFrame,
        test_share: float = TEST_SHARE,
        seed: int = SEED,
        *,
        encoded: Mapping[str, str] = ONE_HOT_PREFIXES,
        carry: Sequence[str] = (),
    ) -> "ModelInput":
        """Fit and apply preprocessing on all of `traits`, and assign the train/test split.

        Args:
            carry: Additional columns of `traits` to pass through unchanged.
        """
        completion = Completion.learn(traits)
        columns = ["prospect_id", "round", *NUMERIC_FEATURES, *encoded, *carry]
        imputed_df = materialize(completion.complete_rows(traits).select(columns))
        preparation, split_df = run_concurrently(
            traits.sparkSession,
            partial(Preparation.learn, completion, imputed_df, encoded),
            partial(with_split, imputed_df, test_share, seed),
        )
        features_df = preparation.scale_and_encode(split_df)
        return cls(preparation, features_df.drop(*encoded))

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> "ModelInput":
        return cls.build(read_traits_from_folder(spark, data_dir))

    @property
    def train(self) -> DataFrame:
        return self.rows.filter(IS_TRAIN)

    @property
    def test(self) -> DataFrame:
        return self.rows.filter(IS_TEST)

    def training_set(self) -> AbstractContextManager[TrainingSet]:
        """Return a context manager that caches the training rows, with `round` as the label."""
        return training_set(
            self.train, self.preparation.features, "round", "prospect_id"
        )


def with_split(
    rows: DataFrame, test_share: float = TEST_SHARE, seed: int = SEED
) -> DataFrame:
    """Add a train/test `split` column, stratified by round."""
    split = Split.draw(rows, "round", "prospect_id", test_share, seed)
    return rows.withColumn("split", split.column())


def split_by_latest_year(traits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split prospects into earlier years and the latest year."""
    latest_year = F.lit(traits.agg(F.max("year")).first()[0])
    return traits.filter(F.col("year") < latest_year), traits.filter(
        F.col("year") == latest_year
    )


def modeling_table(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the train and test sets and return their union, listing active indicators in one column.

    The stored train_set and test_set have one 0/1 column per indicator instead.
    """
    target = target or new_output_path(spark, "modeling")
    model_input = ModelInput.from_folder(spark, data_dir)
    stored_dfs = run_concurrently(
        spark,
        partial(store, model_input.train, target, "train_set"),
        partial(store, model_input.test, target, "test_set"),
    )
    names = model_input.preparation.encoder.names()
    indicators = F.concat_ws(
        ",", *(F.when(F.expr(f"{quoted(name)} = 1"), name) for name in names)
    )
    return union_by_name(*stored_dfs).select(
        "prospect_id",
        "round",
        "split",
        *NUMERIC_FEATURES,
        indicators.alias("indicators"),
    )


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each prospect's round as `label` and their features as an array.

    The array's column metadata lists the feature names under `names`.
    """
    model_input = ModelInput.build(
        read_traits_from_folder(spark, data_dir), test_share=0
    )
    feature_names = model_input.preparation.features
    return model_input.rows.select(
        "prospect_id",
        F.col("round").alias("label"),
        F.lit(len(feature_names)).alias("n_features"),
        as_array(feature_names).alias("features", metadata={"names": feature_names}),
    )


def stratified_split(
    spark: SparkSession, data_dir: str, test_share: float = 0.25, seed: int = SEED
) -> DataFrame:
    """Return each prospect's train/test assignment with their round's total and test row counts."""
    prospects = read_prospects_without_metrics(spark, data_dir)
    rounds = materialize(prospects.select("prospect_id", "round"))
    split = Split.draw(rounds, "round", "prospect_id", test_share, seed)
    return rounds.select(
        "*",
        split.column().alias("split"),
        map_values("round", split.sizes).cast("bigint").alias("round_rows"),
        map_values("round", split.quotas).cast("bigint").alias("round_test_rows"),
    )


def features_for_new_class(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Fit and save preprocessing on earlier years, then apply it to the latest draft class."""
    path = f"{target or new_output_path(spark, 'new-class')}/preparation"
    history, new_class = split_by_latest_year(read_traits_from_folder(spark, data_dir))
    with new_version(spark, path) as version_path:
        ModelInput.build(history, test_share=0).preparation.save(version_path)
    preparation = Preparation.load(spark, current_version_path(spark, path))
    return preparation.apply(new_class).select(
        "prospect_id", "position_group", "age_bin", "college_tier", *SCALED_COLUMNS
    )


QUERIES = (modeling_table, feature_vectors, stratified_split, features_for_new_class)
