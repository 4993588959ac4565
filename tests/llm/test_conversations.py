"""Tests for conversation repair. All chat turns are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from draftroom.llm import repair_search as search
from draftroom.llm.conversations import repair_conversations, build_repair_report
from draftroom.llm.repair_search import EditCosts
from draftroom.workspace import create_local_df
from tests.llm import corpus
from tests.llm.plain_repairs import (
    repair_by_dynamic_programming,
    repair_by_brute_force,
    reference_report,
)
from tests.support import executed_plan, collect_sorted_rows, settings

COSTS = [
    EditCosts(),
    EditCosts(rerole=3, delete=4, insert=1, truncated=2),
    EditCosts(1, 1, 1, 0),
]
ROLES = (
    ["user"] * 4
    + ["assistant"] * 4
    + ["system", "system", "tool", "agent", "User", "", None]
)
ENDINGS = [".", ".", "!", "? \n", "", ".\xa0", "。"]


def turns(spark, rows):
    schema = "conv_id long, turn int, role string, text string"
    return create_local_df(spark, rows, schema).repartition(3)


def random_rows(conv_id, length):
    """Generate random rows with all fault types and duplicate, missing and null turn numbers."""
    choice = random.Random(str(conv_id)).choice
    texts = [f"Line {n}{choice(ENDINGS)}" for n in range(length)] + [
        choice([None, "", " \t\x0b\r"])
    ]
    turn_numbers = [None, *range(-2, 2 * length)]
    return [
        (conv_id, choice(turn_numbers), choice(ROLES), choice(texts))
        for _ in range(length)
    ]


def collect_report(df, **options):
    rows = build_repair_report(repair_conversations(df, **options)).collect()
    assert len({row.conv_id for row in rows}) == len(rows)
    return {conv_id: tuple(rest) for conv_id, *rest in rows}


@pytest.mark.parametrize("costs", COSTS)
def test_repairs_match_brute_force_optimum(spark, costs):
    conversations = [
        [(r or "", t or "") for *_, r, t in random_rows(n, 1 + n % 3)]
        for n in range(45)
    ]
    rows = [
        (n, turn, *message)
        for n, messages in enumerate(conversations)
        for turn, message in enumerate(messages)
    ]
    actual = repair_conversations(turns(spark, rows), costs=costs)
    expected = [
        (n, *repair_by_brute_force(messages, costs))
        for n, messages in enumerate(conversations)
    ]
    assert (
        collect_sorted_rows(actual, "conv_id", "cost", "audit", "messages") == expected
    )
    assert [
        (n, *repair_by_dynamic_programming(messages, costs))
        for n, messages in enumerate(conversations)
    ] == expected


@pytest.mark.parametrize(
    ("costs", "part_size"), [*zip(COSTS, (256, 16, 5)), (EditCosts(), 8)]
)
def test_edge_case_report_matches_reference_for_any_part_size(spark, costs, part_size):
    rows = [
        row for n in range(200) for row in random_rows(n, 1 + n % 70)
    ] + random_rows(None, 30)
    rows += [
        (900, turn, "user", corpus.generate_text(300_000, 1) + ".")
        for turn in (0, 0, 1)
    ]
    df = corpus.with_conflicting_columns(turns(spark, rows)).selectExpr(
        "*", "0 AS key", "0 AS cost"
    )
    assert collect_report(df, costs=costs, part_size=part_size) == reference_report(
        rows, costs
    )


def test_repairs_conversation_with_multiple_faults(spark):
    conversation = [
        ("system", "Be brief."),
        ("user", "Hi!"),
        ("user", "Hi!"),
        ("user", "Hello."),
    ]
    conversation += [("assistant", " "), ("user", "And th")]
    rows = [
        (1, turn, *message) for turn, message in zip((0, 1, 1, 2, 5, 6), conversation)
    ]
    repaired = repair_conversations(turns(spark, rows))
    expected_messages = [
        ("system", "Be brief."),
        ("user", "Hi!"),
        ("assistant", "Hello."),
    ]
    assert collect_sorted_rows(repaired) == [
        (1, 0, 2, 1, 1, 1, 2, 7, "KKDRDD", expected_messages, True)
    ]


def test_skewed_conversation_is_split_across_tasks(spark):
    df = spark.range(90_000).selectExpr(
        "IF(id < 30000, -1, id DIV 6) AS conv_id",
        "id AS turn",
        "IF(id % 2 = 0 OR id % 1000 = 1, 'user', 'assistant') AS role",
        "concat('Line ', id, '.') AS text",
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        repaired = repair_conversations(df)
        hot_key_parts = (
            repaired.withColumn("task", F.spark_partition_id())
            .filter("conv_id = -1")
            .collect()
        )
        report = build_repair_report(repaired).filter("conv_id = -1").first()
    assert (
        max(len(part.messages) for part in hot_key_parts) == 256
        and len({part.task for part in hot_key_parts}) > 3
    )
    assert (report.cost, report.audit) == (30, ("KR" + "K" * 998) * 30)


def test_bound_and_dominance_pruning_keep_search_near_linear():
    class CountingList(list):
        visits = 0

        def __getitem__(self, state):
            CountingList.visits += 1
            return super().__getitem__(state)

    steps_by_kind = search.build_message_steps(EditCosts())
    rng = random.Random(1)
    kinds = [kind for kind in ["u.", "a."] * 500 if rng.random() > 0.1]
    steps = [CountingList(steps_by_kind[kind]) for kind in kinds] + [
        search.build_closing_step(EditCosts())
    ]
    assert (
        search.find_min_cost_path(steps, search.START, search.ACCEPTING_STATES).cost
        > 100
    )
    assert CountingList.visits < 3 * len(kinds)


def test_sample_report_matches_reference_with_one_shuffle(spark, training_dir):
    df = spark.read.parquet(f"{training_dir}/conversations.parquet")
    assert collect_report(df) == reference_report(df.collect())
    assert (
        executed_plan(build_repair_report(repair_conversations(df))).count("Exchange")
        == 1
    )


def test_empty_input_returns_no_rows_and_zero_edit_cost_raises(spark):
    assert collect_report(turns(spark, [])) == {}
    with pytest.raises(ValueError, match="at least 1"):
        EditCosts(insert=0)
