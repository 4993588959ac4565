"""Detect multiline quoted fields in a CSV file without reading it sequentially.

A quote opens a field only at the start of that field. Anywhere else, as in 6'2", it is a literal.
Counting quotes therefore cannot find record boundaries, and parsing a line depends on all preceding
lines. However, a line can start in only two states: inside or outside a quoted field. Matching it
for both gives a state transition function, and these functions are composed with a prefix scan,
first within blocks of lines and then across the blocks of a file.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from draftroom.workspace import materialize, materialized

_LINES_PER_BLOCK = 2**18

# Possessive quantifiers give linear matching time and constant stack depth for any line length.
_OPEN_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+'
_FIELD_PATTERN = rf'(?:{_OPEN_FIELD_PATTERN}"[^,]*+|[^",][^,]*+|)'
_ENDS_IN_QUOTES_PATTERN = rf"\A(?:{_FIELD_PATTERN},)*+{_OPEN_FIELD_PATTERN}\z"


def has_unclosed_quote(line: Column) -> Column:
    """Return whether a line that starts a record ends inside a quoted field."""
    # A trailing quote after ordinary text is a closing quote or a literal, whatever precedes it.
    may_be_open = (
        ~line.endswith('"') | line.endswith('""') | line.endswith(',"') | (line == '"')
    )
    return line.contains('"') & may_be_open & line.rlike(_ENDS_IN_QUOTES_PATTERN)


def find_multiline_boundaries(lines: DataFrame) -> DataFrame:
    """Return each `line` where a multiline record starts or ends. Starts and ends alternate.

    `lines` must have a `file`, an increasing `line` number, and the text in `value`. Raises a
    ValueError naming the file if one ends inside a quoted field.
    """
    value = F.col("value")
    # Each flag says whether the line ends inside a quoted field. Only quotes can change the state.
    transitions = lines.filter(value.contains('"')).select(
        "file",
        "line",
        F.expr(f"line DIV {_LINES_PER_BLOCK} AS block"),
        has_unclosed_quote(value).alias("from_outside"),
        has_unclosed_quote(F.concat(F.lit('"'), value)).alias("from_inside"),
    )
    line_states = _with_prefix_scan(
        transitions, Window.partitionBy("file", "block").orderBy("line")
    )
    with materialized(line_states.filter("before <> after")) as state_changes:
        blocks = state_changes.groupBy("file", "block").agg(
            F.max_by("after", "line").alias("whole")
        )
        window = Window.partitionBy("file").orderBy("block")
        entry_states = _with_prefix_scan(
            blocks.select("file", "block", "whole.*"), window
        ).selectExpr("file", "block", "before.from_outside AS entered_inside")
        changed_expr = "before.{0} <> after.{0}".format
        boundaries = state_changes.join(entry_states, ["file", "block"]).filter(
            f"IF(entered_inside, {changed_expr('from_inside')}, {changed_expr('from_outside')})"
        )
        boundaries = materialize(boundaries.select("file", "line"))
    if unclosed := boundaries.groupBy("file").count().filter("count % 2 = 1").head():
        raise ValueError(f"a quote in {unclosed.file} is never closed")
    return boundaries.select("line")


def _with_prefix_scan(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Add the exclusive (`before`) and inclusive (`after`) prefix scans of the state transitions.

    A transition preserves, toggles or sets the state. The current state is therefore the last value
    set, or the initial state if none was, flipped once for each toggle since.
    """
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    outside, inside, parity = map(F.col, ("from_outside", "from_inside", "swapped"))
    last_set = F.last(F.when(outside == inside, outside != parity), ignorenulls=True)
    scanned = transitions.withColumn(
        "swapped", F.count_if(outside & ~inside).over(preceding) % 2 == 1
    )
    scanned = scanned.withColumn("last_set", last_set.over(preceding))
    before = {
        name: F.coalesce("last_set", F.lit(initial_state)) != parity
        for name, initial_state in (("from_outside", False), ("from_inside", True))
    }
    after = {
        name: F.when(state, inside).otherwise(outside) for name, state in before.items()
    }
    return scanned.select(
        *transitions.drop(*before).columns,
        F.struct(*(state.alias(name) for name, state in before.items())).alias(
            "before"
        ),
        F.struct(*(state.alias(name) for name, state in after.items())).alias("after"),
    )
