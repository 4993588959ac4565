"""Invertible Bloom lookup tables (Goodrich and Mitzenmacher, 2011) as Spark expressions.

A table is an array of cells split into three equal subtables. Each key is hashed to one cell per
subtable, which stores a `count`, the XOR of its `keys` and the XOR of their hashes as `checks`.
Subtracting one table from another cancels the keys they share. The difference is decoded by
peeling: recover the key from each pure cell (one holding a single key), then remove it from its
other cells to expose more pure cells. Decoding succeeds if there are somewhat more cells than
differing keys, regardless of how many keys the two tables share.

All operations run within a single row and use only built-in functions.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

NUM_SUBTABLES = 3

# Each step peels all pure cells at once, so even a huge table needs few steps. A table that needs
# more is nearly full and is treated as a decoding failure.
_PEELING_STEPS = 24

# Tables are built by sorting packed integers: cell index in the high bits, item index in the low.
_ITEM_BITS = 32


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once, which Spark does not guarantee in lambdas."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def build(keys: Column, width: Column) -> Column:
    """Build a table from an array of distinct 64-bit keys, with `width` cells per subtable."""
    return _build_table_from_cells(
        F.transform(keys, lambda key: _make_cell(F.lit(1), key, F.xxhash64(key))), width
    )


def subtract(table: Column, other: Column) -> Column:
    """Return the cell-wise difference of two tables of the same size."""
    return F.zip_with(
        table, other, lambda a, b: _xor_cells(a["count"] - b["count"], a, b)
    )


def count_keys(table: Column) -> Column:
    """Return the number of keys a table was built from."""
    total = F.aggregate(table, F.lit(0), lambda acc, cell: acc + cell["count"])
    return (total / NUM_SUBTABLES).cast("int")


def peel(difference: Column) -> Column:
    """Decode the sorted keys found only in the first table (`removed`) or the second (`added`).

    Returns null if the table is too small to decode the difference.
    """

    def make_state(cells: Column, found: Column, stuck: bool) -> Column:
        return F.struct(
            cells.alias("cells"), found.alias("found"), F.lit(stuck).alias("stuck")
        )

    def peel_step(state: Column, _: Column) -> Column:
        cells, found = state["cells"], state["found"]

        def remove_pure_cells(pure_cells: Column) -> Column:
            remaining = subtract(
                cells,
                _build_table_from_cells(
                    pure_cells, (F.size(cells) / NUM_SUBTABLES).cast("int")
                ),
            )
            next_state = make_state(remaining, F.concat(found, pure_cells), False)
            return F.when(
                F.size(pure_cells) == 0, make_state(cells, found, True)
            ).otherwise(next_state)

        return F.when(state["stuck"], state).otherwise(
            let(_find_pure_cells(cells), remove_pure_cells)
        )

    def finalize(state: Column) -> Column:
        def get_keys_with_count(count: int) -> Column:
            return F.filter(state["found"], lambda cell: cell["count"] == count)["keys"]

        removed, added = (F.sort_array(get_keys_with_count(count)) for count in (1, -1))
        is_decoded = F.forall(
            state["cells"], lambda cell: (cell["count"] == 0) & (cell["checks"] == 0)
        )
        return F.when(
            is_decoded, F.struct(removed.alias("removed"), added.alias("added"))
        )

    empty_array = F.array().cast("array<struct<count int, keys long, checks long>>")
    steps = F.sequence(F.lit(1), F.lit(_PEELING_STEPS))
    return F.aggregate(
        steps, make_state(difference, empty_array, False), peel_step, finalize
    )


def to_text(table: Column) -> Column:
    """Serialize a table as comma-separated `count:keys:checks` cells, leaving empty cells blank."""

    def format_cell(cell: Column) -> Column:
        formatted = F.concat_ws(":", cell["count"], cell["keys"], cell["checks"])
        return F.when(cell["count"] == 0, "").otherwise(formatted)

    return F.array_join(F.transform(table, format_cell), ",")


def from_text(text: Column) -> Column:
    """Parse a table serialized by `to_text`."""

    def parse_cell(fields: Column) -> Column:
        return _make_cell(
            fields[0].cast("int"), fields[1].cast("long"), fields[2].cast("long")
        )

    def split_fields(cell: Column) -> Column:
        return F.split(F.when(cell == "", "0:0:0").otherwise(cell), ":")

    return F.transform(F.transform(F.split(text, ","), split_fields), parse_cell)


def _make_cell(count: Column, keys: Column, checks: Column) -> Column:
    return F.struct(count.alias("count"), keys.alias("keys"), checks.alias("checks"))


def _xor_cells(count: Column, a: Column, b: Column) -> Column:
    return _make_cell(
        count, a["keys"].bitwiseXOR(b["keys"]), a["checks"].bitwiseXOR(b["checks"])
    )


def _find_pure_cells(cells: Column) -> Column:
    """Return the distinct cells that hold exactly one key."""

    def is_pure(cell: Column) -> Column:
        return (F.abs(cell["count"]) == 1) & (
            F.xxhash64(cell["keys"]) == cell["checks"]
        )

    # Avoid `array_distinct`, which is quadratic for structs.
    def deduplicate_sorted(sorted_cells: Column) -> Column:
        def is_first_occurrence(cell: Column, index: Column) -> Column:
            return ~cell["keys"].eqNullSafe(F.get(sorted_cells, index - 1)["keys"])

        return F.filter(sorted_cells, is_first_occurrence)

    return let(F.sort_array(F.filter(cells, is_pure)), deduplicate_sorted)


def _build_table_from_cells(items: Column, width: Column) -> Column:
    """Build a table from `items`, an array of single-key cells, in O(n log n) time.

    Sorting groups each cell's items after a sentinel, which is encoded as item index 0.
    """
    width = width.cast("long")

    def encode_item(item: Column, index: Column) -> Column:
        cell_indices = (
            subtable * width + F.pmod(F.xxhash64(item["keys"], width + subtable), width)
            for subtable in range(NUM_SUBTABLES)
        )
        return F.array(
            *(
                F.shiftleft(cell_index, _ITEM_BITS) + index + 1
                for cell_index in cell_indices
            )
        )

    def get_item_index(code: Column) -> Column:
        return code.bitwiseAND((1 << _ITEM_BITS) - 1).cast("int")

    def aggregate_cells(items: Column, codes: Column) -> Column:
        def add_item(cell: Column, item: Column) -> Column:
            return _xor_cells(cell["count"] + item["count"], cell, item)

        def build_cell(offset: Column, next_offset: Column) -> Column:
            cell_codes = F.slice(
                codes, offset + 2, F.coalesce(next_offset, F.size(codes)) - offset - 1
            )
            cell_items = F.transform(
                cell_codes, lambda code: items[get_item_index(code) - 1]
            )
            zero = F.lit(0).cast("long")
            return F.aggregate(cell_items, _make_cell(F.lit(0), zero, zero), add_item)

        indices = F.sequence(F.lit(0), F.size(codes) - 1)
        sentinel_offsets = F.filter(
            indices, lambda index: get_item_index(codes[index]) == 0
        )
        return let(
            sentinel_offsets,
            lambda offsets: F.zip_with(
                offsets, F.slice(offsets, 2, F.size(offsets)), build_cell
            ),
        )

    def build_table(items: Column) -> Column:
        stride = F.lit(1 << _ITEM_BITS)
        sentinels = F.sequence(
            F.lit(0).cast("long"), (NUM_SUBTABLES * width - 1) * stride, stride
        )
        codes = F.sort_array(
            F.concat(sentinels, F.flatten(F.transform(items, encode_item)))
        )
        return let(codes, lambda sorted_codes: aggregate_cells(items, sorted_codes))

    return let(items, build_table)
