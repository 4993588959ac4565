"""Test streams with out-of-order edge-case rows and failures between a write and its checkpoint."""

import pyarrow.parquet as pq
import pytest
from draftroom.plans.forecasting import forecast_round
from draftroom.plans.prospects import read_model_metrics
from draftroom.sources.tables import read_table
from draftroom.streaming.careers import (
    link_combine_stream,
    track_career_totals,
    track_player_info,
)
from draftroom.streaming.prospects import (
    score_combine_stream,
    track_college_stats,
    track_first_combines,
    track_prospects,
)
from tests.support import write_rows


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")


def test_stream_without_input_files_produces_empty_table(spark, tmp_path, target):
    (tmp_path / "stats").mkdir()
    result_df = track_college_stats(spark, str(tmp_path / "stats"), target)
    assert (result_df.columns, result_df.collect()) == (
        ["player_key", "metric", "value"],
        [],
    )


def test_stream_rejects_files_with_mismatched_schema(spark, tmp_path, target):
    write_rows(tmp_path / "stats" / "1.parquet", "drafts", [{"url": "page/1"}])
    with pytest.raises(ValueError, match="no column named stat, value"):
        track_college_stats(spark, str(tmp_path / "stats"), target)
