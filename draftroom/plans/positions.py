"""Standardize position codes, whose spelling and granularity vary by source."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from draftroom.football import (
    POSITION_CORRECTIONS,
    SIDES_OF_BALL,
    STANDARD_POSITION_GROUPS,
    STANDARD_POSITIONS,
)
from draftroom.functions.categories import map_categories, recode
from draftroom.sources.tables import read_table


def standard_position(code: Column | str) -> Column:
    """Map a roster position code to its standard position."""
    return map_categories(code, STANDARD_POSITIONS)


def standard_group(position: Column | str) -> Column:
    """Map a standard position to its position group."""
    return map_categories(position, STANDARD_POSITION_GROUPS)


def side_of_ball(group: Column | str) -> Column:
    """Map a position group to offense, defense or special teams."""
    return map_categories(group, SIDES_OF_BALL)


def position_taxonomy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each roster row's standard position, group and side of the ball, where known."""
    return (
        read_table(spark, data_dir, "rosters")
        .select("row_no", "position", standard_position("position").alias("rolled"))
        .withColumn("position_group", standard_group("rolled"))
        .withColumn("side_of_ball", side_of_ball("position_group"))
    )


def correct_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each draft pick's position to its canonical code and flag the rows that changed."""
    return (
        read_table(spark, data_dir, "drafts")
        .select("row_no", "pos", recode("pos", POSITION_CORRECTIONS).alias("corrected"))
        .withColumn("changed", ~F.equal_null("pos", "corrected"))
    )


QUERIES = (position_taxonomy, correct_positions)
