"""Document fingerprints for computing paragraph-level diffs between versions.

A fingerprint is a fixed-size invertible Bloom lookup table (IBLT) of a text's paragraph digests. A
paragraph is a line with surrounding whitespace trimmed; blank lines, duplicates and order are
ignored. All operations run in the JVM and require no shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from draftroom.llm import iblt
from draftroom.llm.frames import text_or_empty, with_struct_fields

DEFAULT_WIDTH = 16

# The widest table would exceed the maximum row size, so retries are never exhausted in practice.
_DOUBLINGS = 24


def paragraph_digests(text: Column) -> Column:
    """Return the distinct `xxhash64` digests of a text's paragraphs."""
    lines = F.transform(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\r")))
    paragraphs = F.filter(lines, lambda line: line != "")
    return F.array_distinct(
        F.transform(paragraphs, lambda paragraph: F.xxhash64(paragraph))
    )


def with_fingerprint(
    documents: DataFrame, *, width: int = DEFAULT_WIDTH, text_column: str = "text"
) -> DataFrame:
    """Add or replace `fingerprint`, an IBLT of 3 * `width` cells serialized as a string.

    Null text is treated as empty.
    """
    table = iblt.build(paragraph_digests(text_or_empty(text_column)), F.lit(width))
    return documents.withColumn("fingerprint", iblt.to_text(table))


def fingerprint_changes(old: Column, new: Column) -> Column:
    """Return the `removed` and `added` digests using only two stored fingerprints.

    Returns null if either fingerprint is null, their widths differ, or the diff exceeds the
    decoding capacity of about two changes per three cells.
    """

    def decode_diff(tables: Column) -> Column:
        same_width = F.size(tables[0]) == F.size(tables[1])
        return F.when(same_width, iblt.peel(iblt.subtract(tables[0], tables[1])))

    return iblt.let(F.array(iblt.from_text(old), iblt.from_text(new)), decode_diff)


def compare_versions(
    documents: DataFrame,
    *versions: str,
    width: int = DEFAULT_WIDTH,
    text_column: str = "text",
) -> DataFrame:
    """Add the text's `fingerprint` and a `<version>_changes` struct per text column in `versions`.

    Each struct contains the version's `fingerprint`, the `removed` and `added` paragraph digests,
    `likeness` (the Jaccard similarity of the paragraph sets), and the `width` at which peeling
    succeeded. If the fingerprints are too small to decode, both tables are rebuilt at double the
    width until peeling succeeds, so the diff is always complete.

    Null text is treated as empty, and two texts without paragraphs have a `likeness` of 1. Rows are
    compared independently. Input columns are preserved unless an output column has the same name.
    Empty input produces empty output.
    """

    def build_sketch(text: Column) -> Column:
        def with_table(digests: Column) -> Column:
            table = iblt.build(digests, F.lit(width))
            return F.struct(digests.alias("digests"), table.alias("table"))

        return iblt.let(paragraph_digests(text), with_table)

    def compare_sketches(sketches: Column) -> Column:
        def build_output_struct(changes: Column) -> Column:
            fields = (
                changes[i].alias(f"{name}_changes") for i, name in enumerate(versions)
            )
            return F.struct(
                iblt.to_text(sketches[0]["table"]).alias("fingerprint"), *fields
            )

        version_sketches = F.slice(sketches, 2, len(versions))
        diffs = F.transform(
            version_sketches, lambda new: _changes(sketches[0], new, width)
        )
        return iblt.let(diffs, build_output_struct)

    texts = F.array(*map(text_or_empty, (text_column, *versions)))
    return with_struct_fields(
        documents, iblt.let(F.transform(texts, build_sketch), compare_sketches)
    )


def _changes(old: Column, new: Column, initial_width: int) -> Column:
    """Diff two sketches (`digests`, `table`), retrying with wider tables until peeling succeeds."""

    def get_table(sketch: Column, width: Column) -> Column:
        rebuilt = iblt.build(sketch["digests"], width)
        return F.when(width == initial_width, sketch["table"]).otherwise(rebuilt)

    def try_decode(diff: Column, width: Column) -> Column:
        # Peeling recovers at most one key per cell.
        exceeds_capacity = iblt.NUM_SUBTABLES * width < F.abs(
            F.size(old["digests"]) - F.size(new["digests"])
        )
        peeled = iblt.peel(iblt.subtract(get_table(old, width), get_table(new, width)))
        decoded = iblt.let(peeled, lambda keys: keys.withField("width", width))
        return F.when(diff.isNotNull() | exceeds_capacity, diff).otherwise(decoded)

    def build_changes_struct(diff: Column) -> Column:
        def compute_jaccard(n_old: Column) -> Column:
            n_shared = n_old - F.size(diff["removed"])
            n_union = n_old + F.size(diff["added"])
            return F.when(n_union == 0, 1.0).otherwise(n_shared / n_union)

        return F.struct(
            iblt.to_text(new["table"]).alias("fingerprint"),
            *(diff[name].alias(name) for name in ("removed", "added")),
            iblt.let(iblt.count_keys(old["table"]), compute_jaccard).alias("likeness"),
            diff["width"].alias("width"),
        )

    widths = F.lit(
        [initial_width << attempt for attempt in range(_DOUBLINGS + 1)]
    ).cast("array<long>")
    null_diff = F.lit(None).cast(
        "struct<removed array<long>, added array<long>, width long>"
    )
    return F.aggregate(widths, null_diff, try_decode, build_changes_struct)
