"""Fault detection and minimum-cost structural repair for chat conversations.

Conversations are stored in parts with a bounded number of messages. Nearly all fit in one part and
need one shuffle and one search (see `repair_search`), which runs on a two-character code per
message rather than on the text.

Longer conversations are sorted across tasks and split into parts. Each part is searched for every
pair of start and end states. The same search then recursively composes runs of parts until one
spans the conversation, and the chosen boundary states are propagated back to the parts. The repair
does not depend on where the conversation is split.
"""

import hashlib
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from draftroom.llm import repair_search as search
from draftroom.llm.frames import text_or_empty, with_struct_fields
from draftroom.llm.repair_search import EditCosts, Move
from draftroom.operators.joins import lookup, unmatched
from draftroom.operators.ordering import with_position
from draftroom.workspace import materialize

COUNT_COLUMNS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

_WHITE_SPACE = " \t\n\x0b\x0c\r"
_SENTENCE_ENDS = ".!?"
_VALID_ROLE_PAIRS = ("su", "ua", "au")

_SEARCH_CACHE_SIZE = 4096

_PART_KEYS = ["key", "part"]
_STEP_SCHEMA = "array<array<struct<cost: long, audit: string, state: int>>>"
_REPAIR_SCHEMA = "struct<cost: long, audit: string, sources: array<struct<index: int, role: string>>>"


def repair_conversations(
    turns: DataFrame,
    *,
    costs: EditCosts = EditCosts(),
    part_size: int = 256,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """Repair each conversation to be empty, or an optional system message and complete exchanges.

    Returns one row per `conv_id` and `part`. A conversation of up to `part_size` rows is flagged
    `whole` and has only part 0. For longer ones, sum or concatenate these columns across parts:

    * `messages`: the repaired `role` and `text` pairs. Inserted messages have empty text.
    * `audit` and `cost`: the minimum-cost edit sequence, with ties broken by ASCII order.
    * `blank`, `duplicate`, `truncated`: row counts by first matching fault. Respectively, the row
      is whitespace-only, repeats an earlier role and text, or does not end in one of `.!?`. Blank
      and duplicate rows are always deleted.
    * `illegal`: the number of invalid role transitions. `gaps`: the count of missing turn numbers.

    Rows are ordered by turn (nulls first), then role and text. A null role or text is treated as
    empty, texts are read in full regardless of length, and rows with a null id form one
    conversation. Repeated rows count as duplicates, other columns are ignored, and empty input
    returns an empty DataFrame.
    """
    if part_size < 2:
        raise ValueError("a part must hold at least two messages")
    df = turns.select(
        # Wrap the id in a struct to make the join key null-safe.
        F.struct(F.col(id_column).alias("conv_id")).alias("key"),
        F.col(turn_column).cast("long").alias("turn"),
        text_or_empty(role_column).alias("role"),
        text_or_empty(text_column).alias("text"),
    )
    part_counts = df.groupBy("key").agg(
        F.ceil(F.count("*") / part_size).alias("n_parts")
    )
    multipart = materialize(part_counts.where("n_parts > 1"))
    max_parts = multipart.agg(F.max("n_parts")).first()[0]

    single_part = _with_fault_counts(
        _as_single_part(unmatched(df, multipart, ["key"]) if max_parts else df)
    )
    states = {"start": F.lit(search.START), "end": F.lit(None).cast("int")}
    repaired = _repair_parts(single_part.withColumns(states), costs).withColumn(
        "whole", F.lit(True)
    )
    if not max_parts:
        return repaired

    parts = materialize(
        _with_fault_counts(
            _split_into_parts(lookup(df, multipart, ["key"], "inner"), part_size)
        )
    )
    steps = parts.select(
        *_PART_KEYS, _make_part_step_udf(costs)("kinds", "last").alias("step")
    )
    with_states = parts.join(
        materialize(_find_boundary_states(steps, max_parts, part_size)), _PART_KEYS
    )
    return repaired.unionByName(
        _repair_parts(with_states, costs).withColumn("whole", F.lit(False))
    )


def build_repair_report(repaired: DataFrame) -> DataFrame:
    """Aggregate the output of `repair_conversations` to one row per conversation.

    Each row has the `COUNT_COLUMNS`, `audit` and `repaired_sha256`, the digest of its messages as
    `role:text` lines. A digest cannot be computed in parallel, so the parts of a long conversation
    stream through a single task, which keeps only the audit in memory.
    """
    lines = F.transform("messages", lambda m: F.concat_ws(":", m["role"], m["text"]))
    parts = repaired.withColumn("lines", F.array_join(lines, "\n"))
    digest = F.sha2("lines", 256).alias("repaired_sha256")
    single_part = parts.where("whole").select(
        "conv_id", *COUNT_COLUMNS, "audit", digest
    )
    schema = single_part.schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sorted_parts = (part for batch in batches for part in batch.to_pylist())
        for conv_id, conv_parts in groupby(sorted_parts, lambda part: part["conv_id"]):
            row = {"conv_id": conv_id, **_aggregate_parts(conv_parts)}
            yield pa.RecordBatch.from_pylist([row], arrow_schema)

    multipart = parts.where("NOT whole").drop("messages").repartition("conv_id")
    return single_part.union(
        multipart.sortWithinPartitions("conv_id", "part").mapInArrow(
            aggregate_partition, schema
        )
    )


def _aggregate_parts(parts: Iterator[dict]) -> dict:
    counts = Counter()
    audits = []
    digest = hashlib.sha256()
    separator = ""
    for part in parts:
        counts.update({name: part[name] for name in COUNT_COLUMNS})
        audits.append(part["audit"])
        if part["lines"]:
            digest.update((separator + part["lines"]).encode())
            separator = "\n"
    return {**counts, "audit": "".join(audits), "repaired_sha256": digest.hexdigest()}


def _as_single_part(df: DataFrame) -> DataFrame:
    """Collect each conversation into one part, with the same columns as `_split_into_parts`."""
    messages = F.expr(
        "sort_array(collect_list(struct(turn, role, text, false AS seen))) AS turns"
    )
    grouped = df.repartition("key").groupBy("key").agg(messages)
    null_message = "CAST(NULL AS struct<turn: long, role: string>)"
    return grouped.selectExpr(
        "*", "0L AS part", "true AS last", f"{null_message} AS before"
    )


def _split_into_parts(df: DataFrame, part_size: int) -> DataFrame:
    """Split conversations into parts with `turns`, the previous message (`before`) and `last`.

    `last` flags the final part, and `seen` flags messages whose role and text occur in an earlier
    part.
    """
    indexed = with_position(
        df, ["turn", "role", "text"], "place", within=["key"]
    ).selectExpr(
        "*",
        f"place DIV {part_size} AS part",
        "sha2(to_json(array(role, text)), 256) AS content",
    )
    part_ranges = indexed.groupBy("key", "content").agg(
        F.min("part").alias("first"), F.max("part")
    )
    duplicates = materialize(
        part_ranges.where("first < `max(part)`").select("key", "content", "first")
    )
    message = "struct(turn, role, text, coalesce(first < part, false) AS seen)"
    parts = (
        lookup(indexed, duplicates, ["key", "content"])
        .repartition(*_PART_KEYS)
        .groupBy(*_PART_KEYS, F.expr("part + 1 = n_parts AS last"))
        .agg(F.expr(f"sort_array(collect_list({message})) AS turns"))
    )
    last_turns = indexed.where(f"(place + 1) % {part_size} = 0")
    prev_turns = last_turns.selectExpr(
        "key", "part + 1 AS part", "struct(turn, role) AS before"
    )
    return parts.join(prev_turns, _PART_KEYS, "left")


def _with_fault_counts(parts: DataFrame) -> DataFrame:
    """Add the fault counts and `kinds`, the two-character message codes used by the search."""

    def role_code(message: Column) -> Column:
        letter = F.substring(message["role"], 1, 1)
        return F.when(letter.isin(*search.INITIALS), letter).otherwise(
            search.OTHER_ROLE
        )

    def classify_message(message: Column, index: Column) -> Column:
        trimmed = F.col("trimmed")[index]
        contents = F.col("contents")
        is_duplicate = message["seen"] | (
            F.array_position(contents, contents[index]) <= index
        )
        status_code = (
            F.when(trimmed == "", search.BLANK)
            .when(is_duplicate, search.DUPLICATE)
            .when(F.substring(trimmed, -1, 1).isin(*_SENTENCE_ENDS), search.SOUND)
            .otherwise(search.TRUNCATED)
        )
        return F.concat(role_code(message), status_code)

    def check_transition(message: Column, index: Column) -> Column:
        previous = F.get("turns", index - 1).dropFields("text", "seen")
        previous = F.coalesce(previous, F.col("before"))
        is_valid = previous.isNull() | F.concat(
            role_code(previous), role_code(message)
        ).isin(*_VALID_ROLE_PAIRS)
        missing_turns = F.greatest(message["turn"] - previous["turn"] - 1, F.lit(0))
        return F.struct(
            missing_turns.alias("gaps"), (~is_valid).cast("long").alias("illegal")
        )

    annotated = parts.select(
        "*",
        F.transform(
            "turns.text", lambda text: F.rtrim(text, F.lit(_WHITE_SPACE))
        ).alias("trimmed"),
        F.arrays_zip("turns.role", "turns.text").alias("contents"),
        F.transform("turns", check_transition).alias("breaks"),
    ).withColumn("kinds", F.array_join(F.transform("turns", classify_message), ""))
    faults = {
        "blank": search.BLANK,
        "duplicate": search.DUPLICATE,
        "truncated": search.TRUNCATED,
    }
    return annotated.selectExpr(
        *parts.columns,
        "kinds",
        *(
            f"reduce(breaks.{name}, 0L, (a, b) -> a + b) AS {name}"
            for name in ("gaps", "illegal")
        ),
        *(
            f"bigint(regexp_count(kinds, '{code}')) AS {name}"
            for name, code in faults.items()
        ),
    )


def _repair_parts(parts: DataFrame, costs: EditCosts) -> DataFrame:
    """Repair each part from its `start` state to its `end` state (any accepting state if null)."""
    parse_steps = _make_step_parser(costs)

    def repair(kinds: str, is_last: bool, start: int, end: int | None) -> tuple:
        end_states = search.ACCEPTING_STATES if end is None else [end]
        cost, audit, _ = search.find_min_cost_path(
            parse_steps(kinds, is_last), start, end_states
        )
        return cost, audit, list(search.replay_audit(audit, kinds[::2], start))

    def build_message(source: Column) -> Column:
        original = F.get("turns", source["index"])
        role = F.coalesce(source["role"], original["role"])
        return F.struct(
            role.alias("role"), F.coalesce(original["text"], F.lit("")).alias("text")
        )

    repairs = _make_arrow_udf(repair, _REPAIR_SCHEMA, remember=True)(
        "kinds", "last", "start", "end"
    )
    messages = F.transform("sources", build_message).alias("messages")
    return with_struct_fields(parts, repairs).select(
        "key.conv_id", "part", *COUNT_COLUMNS, "audit", messages
    )


def _find_boundary_states(steps: DataFrame, max_parts: int, run_size: int) -> DataFrame:
    """Return each part's `start` and `end` state on the minimum-cost path through all steps."""
    runs = materialize(
        steps.groupBy("key", F.expr(f"part DIV {run_size} AS run"))
        .agg(F.expr("sort_array(collect_list(struct(part, step))).step AS steps"))
        .withColumnRenamed("run", "part")
    )
    if max_parts <= run_size:
        with_states = runs.selectExpr(
            "*", f"{search.START} AS start", "int(NULL) AS end"
        )
    else:
        compose_udf = _make_arrow_udf(
            lambda run: _rank_audits(search.compose_steps(_deserialize_steps(run))),
            _STEP_SCHEMA,
        )
        composed = runs.select(*_PART_KEYS, compose_udf("steps").alias("step"))
        with_states = runs.join(
            _find_boundary_states(composed, -(-max_parts // run_size), run_size),
            _PART_KEYS,
        )

    def trace_path(run: list, state: int, end: int | None) -> list[tuple[int, int]]:
        run, transitions = _deserialize_steps(run), []
        ranks = search.find_min_cost_path(
            run, state, search.ACCEPTING_STATES if end is None else [end]
        ).audit
        for step, rank in zip(run, ranks, strict=True):
            transitions.append((state, state := step[state][int(rank)].state))
        return transitions

    transitions = _make_arrow_udf(trace_path, "array<struct<start: int, end: int>>")(
        "steps", "start", "end"
    )
    return with_states.select(*_PART_KEYS, F.posexplode_outer(transitions)).selectExpr(
        "key", f"part * {run_size} + pos AS part", "col.*"
    )


def _make_part_step_udf(costs: EditCosts) -> Callable[..., Column]:
    """Build a UDF that maps a part's `kinds` and `last` flag to a single composed step."""
    parse_steps = _make_step_parser(costs)
    return _make_arrow_udf(
        lambda *part: _rank_audits(search.compose_steps(parse_steps(*part))),
        _STEP_SCHEMA,
        True,
    )


def _make_step_parser(costs: EditCosts) -> Callable[[str, bool], list[search.Step]]:
    """Build a function that parses a part's `kinds` and `last` flag into search steps."""
    by_kind = search.build_message_steps(costs)
    closing_step = search.build_closing_step(costs)

    def parse_steps(kinds: str, is_last: bool) -> list[search.Step]:
        return [by_kind[kinds[i : i + 2]] for i in range(0, len(kinds), 2)] + [
            closing_step
        ] * is_last

    return parse_steps


def _rank_audits(step: search.Step) -> search.Step:
    """Replace each audit in `step` with its single-digit rank, preserving the tie-break order."""
    ranked = (enumerate(sorted(moves, key=lambda move: move.audit)) for moves in step)
    return [
        [move._replace(audit=str(rank)) for rank, move in moves] for moves in ranked
    ]


def _deserialize_steps(run: list) -> list[search.Step]:
    return [[[Move(**move) for move in moves] for moves in step] for step in run]


def _make_arrow_udf(
    func: Callable, return_type: str, remember: bool = False
) -> Callable[..., Column]:
    """Wrap `func` as an Arrow UDF, memoized if `remember` is set.

    Caching pays off because most conversations share one of a few structures.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    @F.arrow_udf(return_type)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        row_func = lru_cache(_SEARCH_CACHE_SIZE)(func) if remember else func
        for batch in batches:
            yield pa.array(
                [row_func(*row.values()) for row in batch.to_pylist()], arrow_type
            )

    return lambda *columns: apply(F.struct(*columns))
