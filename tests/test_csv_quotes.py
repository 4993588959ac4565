"""Test unescaped quotes and multiline CSV fields against Python's reader. All data is synthetic."""

import csv
import random
import re

import pytest

from draftroom.plans.ingestion import ingest_files
from draftroom.sources import csv_quotes
from draftroom.sources.csv_files import read_csv
from tests.support import (
    executed_plan,
    collect_sorted_rows,
    settings,
    read_stored_table,
    write_csv,
)

SMALL_SPLIT_SETTINGS = {"spark.sql.files.maxPartitionBytes": "5000"}
CSV_FRAGMENTS = ['"', '""', "\r\n", "6'2", "end", *'",\n\r \t\\#é\x00 ￿']


def sparingly_quoted(text):
    needs_quotes = text.startswith('"') or any(char in text for char in ",\r\n")
    return '"' + text.replace('"', '""') + '"' if needs_quotes else text


def write_random_file(path, seed, n_rows, fragments=CSV_FRAGMENTS, line_end="\n"):
    rng = random.Random(seed)
    texts = (
        "".join(rng.choices(fragments, k=rng.randrange(6))) for _ in range(3 * n_rows)
    )
    fields = map(sparingly_quoted, texts)
    lines = ["a,b,c", *map(",".join, zip(fields, fields, fields))]
    path.write_bytes(line_end.join(lines).encode())
    with path.open(newline="", encoding="utf-8") as file:
        return [
            tuple(field or None for field in record) for record in csv.reader(file)
        ][1:]


@pytest.mark.parametrize("block", [7, 2**18])
def test_parallel_read_matches_python_csv_reader(spark, tmp_path, monkeypatch, block):
    monkeypatch.setattr(csv_quotes, "_LINES_PER_BLOCK", block)
    expected = write_random_file(tmp_path / "1.csv", block, 5000)
    expected += write_random_file(tmp_path / "2.csv", 0, 500, line_end="\r\n")
    with settings(spark, SMALL_SPLIT_SETTINGS):
        assert read_csv(spark, str(tmp_path / "1.csv")).rdd.getNumPartitions() > 10
        actual = collect_sorted_rows(read_csv(spark, str(tmp_path), position="at"))
    assert actual == [(i, *record) for i, record in enumerate(expected)]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_reads_multiline_headers(spark, tmp_path, line_end):
    def write_file(name, text):
        (tmp_path / name).write_bytes(text.replace("\n", line_end).encode())

    write_file("1.csv", '"Full\nName",Arm ","40\n\nyards"\n"Ab\nCd",33",4.5\n')
    write_file("2.csv", 'Full Name,Arm ",40 yards\nEf,31",4.75\n')
    write_file("3.csv", '"Full\nName",Arm ","40\nyards"')
    df = read_csv(spark, str(tmp_path), position="at")
    assert df.columns == ["at", "full_name", 'arm_"', "40_yards"]
    assert collect_sorted_rows(df) == [
        (0, f"Ab{line_end}Cd", '33"', 4.5),
        (1, "Ef", '31"', 4.75),
    ]
    write_file("4.csv", '"Full\nName",Arm ","20\nyards"\nGh,30",2.5\n')
    with pytest.raises(ValueError, match="the header of .*4.csv differs"):
        read_csv(spark, str(tmp_path))


def test_unescaped_quotes_alone_do_not_trigger_shuffle(spark, tmp_path):
    expected = write_random_file(tmp_path / "a.csv", 1, 2000, ['"', "6'2", ",", " "])
    df = read_csv(spark, str(tmp_path / "a.csv"), dict.fromkeys("abc", "string"))
    assert df.collect() == expected and "Exchange" not in executed_plan(df)


@pytest.mark.parametrize(
    "record", ['"Tank" Lee,1', '1,2,"Tank" Lee', '",",1,end', '",1"x,2']
)
def test_raises_on_text_after_closing_quote_or_extra_fields(spark, tmp_path, record):
    (tmp_path / "a.csv").write_text(f"a,b\n{record}\n")
    with pytest.raises(Exception, match="MALFORMED"):
        read_csv(spark, str(tmp_path)).collect()


def test_schema_inference_considers_every_record(spark, tmp_path):
    values_by_type = {
        "int": ["+7", "-007", "NA", ""],
        "bigint": ["2147483648", "-9223372036854775808"],
        "double": ["9223372036854775808", "1.", ".5", "-1E+3"],
        "string": [" 1", "1\n", "1d", "0x1", "NaN", "Infinity", "١", ".", "1e", "-"],
    }
    dtypes, last_row = zip(
        *((dtype, text) for dtype, texts in values_by_type.items() for text in texts)
    )
    records = [["1"] * len(last_row) + [""]] * 2000 + [[*last_row, "NA"]]
    header = [f"c{i}" for i in range(len(last_row) + 1)]
    with settings(spark, SMALL_SPLIT_SETTINGS):
        df = read_csv(spark, write_csv(tmp_path / "a.csv", header, records))
    assert [dtype for _, dtype in df.dtypes] == [*dtypes, "double"]


def test_ingest_overwrites_table_for_each_file(spark, tmp_path):
    csv_path = tmp_path / "heights.csv"
    target_dir = str(tmp_path / "tables")
    csv_path.write_text("only\n")
    assert collect_sorted_rows(ingest_files(spark, [str(csv_path)], target_dir)) == [
        ("heights", "only", "float", 0, 0, None, None)
    ]
    csv_path.write_text('Full Name,Ht.,Weight\nAb Cd,6\'2",220\n"Ef\nGh",NA,-5\n')
    assert collect_sorted_rows(ingest_files(spark, [str(csv_path)], target_dir)) == [
        ("heights", "full_name", "text", 2, 2, None, 10),
        ("heights", "ht.", "text", 2, 1, None, 4),
        ("heights", "weight", "integer", 2, 2, 215, None),
    ]
    assert collect_sorted_rows(read_stored_table(spark, target_dir, "heights")) == [
        ("Ab Cd", "6'2\"", 220),
        ("Ef\nGh", None, -5),
    ]
    with pytest.raises(ValueError, match="heights"):
        ingest_files(spark, [str(csv_path), "elsewhere/heights.csv.gz"], target_dir)


def test_codegen_for_wide_quoted_records_stays_below_huge_method_limit(
    spark, tmp_path, capsys
):
    schema = {"text": "string"} | {f"n{i}": "int" for i in range(40)}
    records = [(text, *range(40)) for text in ("plain", ",end", 'a","b', '"', "a,")]
    path = write_csv(tmp_path / "wide.csv", schema, records, csv.QUOTE_ALL)
    df = read_csv(spark, path, schema)
    assert collect_sorted_rows(df) == sorted(records)
    df.explain("codegen")
    # The JVM interprets methods larger than 8000 bytes instead of JIT-compiling them.
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )
