import csv
import gzip
import math
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from draftroom import workspace
from draftroom.sources import database, schemas, store
from draftroom.sources.buckets import collect_bucket_ids
from draftroom.sources.csv_files import read_csv
from draftroom.sources.database import Database
from draftroom.sources.locations import Location
from draftroom.sources.store import AlreadyStoredError, StoredTable
from draftroom.sources.tables import conform_to_schema, read_source, read_table
from draftroom.sources.versions import current_version_path, new_version
from draftroom.workspace import create_local_df
from tests.awkward import EDGE_CASE_STRINGS
from tests.support import (
    inject_failure,
    collect_sorted_rows,
    count_scanned_rows,
    settings,
    write_csv,
)

YEAR_NAME_SCHEMA = {"year": "int", "name": "string"}
SMALL_SPLIT_SETTINGS = {"spark.sql.files.maxPartitionBytes": "500"}


class TestCsv:
    @pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    def test_preserves_text_and_reads_missing_values_as_null(
        self, spark, tmp_path, quoting
    ):
        texts = [*EDGE_CASE_STRINGS, "return\rinside", "both\r\nkinds", '"', " "]
        records = [(text, "x", 1, "NaN") for text in texts] + [
            ("", "x", "NA", ""),
            ("NA", "x", "", 2.5),
        ]
        path = write_csv(
            tmp_path / "a.csv",
            ["Name", "Extra", "Year", "Age"],
            records,
            quoting=quoting,
        )
        actual = read_csv(spark, path, YEAR_NAME_SCHEMA | {"age": "double"}).collect()
        assert actual == [(1, text, None) for text in texts] + [
            (None, None, None),
            (None, None, 2.5),
        ]

    @pytest.mark.parametrize(
        ("name", "content"),
        [
            ("windows.csv", b"year,name\r\n1,a\r\n"),
            ("marked.csv", b"\xef\xbb\xbfyear,name\n1,a\n"),
            ("marked_and_quoted.csv", b'\xef\xbb\xbf"year","name"\n1,a\n'),
            ("blank_headers.csv", b"year,name,,\n1,a,,x\n"),
            ("packed.csv.gz", gzip.compress(b"year,name\n1,a", mtime=0)),
        ],
        ids=lambda value: value if isinstance(value, str) else "",
    )
    def test_common_file_variants(self, spark, tmp_path, name, content):
        (tmp_path / name).write_bytes(content)
        assert read_source(spark, str(tmp_path / name), YEAR_NAME_SCHEMA).collect() == [
            (1, "a")
        ]

    def test_types_are_inferred_without_a_schema(self, spark, tmp_path):
        df = read_csv(
            spark,
            write_csv(
                tmp_path / "a.csv", ["Draft Year", "Name"], [("NA", "a"), (2, "")]
            ),
        )
        assert (df.dtypes, df.collect()) == (
            [("draft_year", "int"), ("name", "string")],
            [(None, "a"), (2, None)],
        )

    def test_missing_column_raises_unless_optional(self, spark, tmp_path):
        path = write_csv(tmp_path / "a.csv", ["name"], [("a",)])
        with pytest.raises(ValueError, match="no column named year"):
            read_csv(spark, path, YEAR_NAME_SCHEMA)
        assert read_csv(spark, path, YEAR_NAME_SCHEMA, optional=["year"]).collect() == [
            (None, "a")
        ]

    @pytest.mark.parametrize("name", ["one line", "two\nlines"])
    @pytest.mark.parametrize(
        "record", [("first", "a", "x"), (1, "a"), (1, "a", "x", "y")]
    )
    def test_malformed_record_fails_the_job(self, spark, tmp_path, name, record):
        records = [(1, name, "x")] * 100 + [record]
        path = write_csv(tmp_path / "a.csv", [*YEAR_NAME_SCHEMA, "ignored"], records)
        with settings(spark, SMALL_SPLIT_SETTINGS), pytest.raises(
            Exception, match="MALFORMED"
        ):
            read_csv(spark, path, YEAR_NAME_SCHEMA).select("name").collect()

    @pytest.mark.parametrize("blank", [[], [""]])
    def test_rejects_files_with_mismatched_headers(self, spark, tmp_path, blank):
        write_csv(tmp_path / "1.csv", ["first", "last", *blank], [("a", "b", *blank)])
        write_csv(tmp_path / "2.csv", ["last", "first", *blank], [("d", "c", *blank)])
        with pytest.raises(ValueError, match="the header of .*csv differs"):
            read_csv(spark, str(tmp_path), {"first": "string", "last": "string"})

    def test_only_the_first_line_of_a_file_is_a_header(self, spark, tmp_path):
        write_csv(tmp_path / "1.csv", ["name"], [("name",), ("a",)])
        write_csv(tmp_path / "2.csv", ["Name"], [("b",)], quoting=csv.QUOTE_ALL)
        df = read_csv(spark, str(tmp_path), {"name": "string"}, position="at")
        assert collect_sorted_rows(df) == [(0, "name"), (1, "a"), (2, "b")]

    def test_unterminated_quote_raises(self, spark, tmp_path):
        (tmp_path / "a.csv").write_text('year,name\n1,"a\n2,b\n')
        with pytest.raises(ValueError, match="a.csv is never closed"):
            read_csv(spark, str(tmp_path), YEAR_NAME_SCHEMA)

    @pytest.mark.parametrize("name", ['quoted "x"', 'four\n\n"lines",\r\nlong'])
    def test_records_are_numbered_across_files_and_splits(self, spark, tmp_path, name):
        for file_index, years in enumerate(
            [range(5), (), range(5, 300), range(300, 340)]
        ):
            write_csv(
                tmp_path / f"{file_index}.csv",
                YEAR_NAME_SCHEMA,
                [(year, name) for year in years],
            )
        with settings(spark, SMALL_SPLIT_SETTINGS):
            numbered_rows = collect_sorted_rows(
                read_csv(spark, str(tmp_path), YEAR_NAME_SCHEMA, position="at")
            )
        assert numbered_rows == [(n, n, name) for n in range(340)]

    def test_multiline_file_is_read_in_parallel(self, spark, tmp_path):
        records = [(year, "line\n" * (year % 7 * 50) + "end") for year in range(30)]
        with settings(spark, SMALL_SPLIT_SETTINGS):
            df = read_csv(
                spark,
                write_csv(tmp_path / "a.csv", YEAR_NAME_SCHEMA, records),
                YEAR_NAME_SCHEMA,
            )
            assert df.rdd.getNumPartitions() > 20
            assert collect_sorted_rows(df) == records


class TestDeclaredTypes:
    def test_widens_narrow_types_and_rejects_incompatible_schemas(self, spark):
        teams_df = create_local_df(
            spark,
            [(1, "x", 2, "extra")],
            "team_code int, name string, conference_code int, other string",
        )
        assert (
            dict(conform_to_schema(teams_df, schemas.TEAMS, "teams").dtypes)
            == schemas.TEAMS
        )
        with pytest.raises(TypeError, match="team_code is string, not bigint"):
            conform_to_schema(
                teams_df.withColumn("team_code", F.lit("1")), schemas.TEAMS, "teams"
            )
        with pytest.raises(ValueError, match="teams has no column named name"):
            conform_to_schema(teams_df.drop("name"), schemas.TEAMS, "teams")

    def test_missing_table_error_includes_table_name(self, spark, tmp_path):
        with pytest.raises(FileNotFoundError, match="rosters"):
            read_table(spark, str(tmp_path), "rosters")


class TestStoredTable:
    @pytest.fixture
    def table(self, spark, tmp_path):
        table = StoredTable(spark, str(tmp_path / "table"))
        table.create(
            create_local_df(spark, [(1, "a"), (2, "b")], "id int, text string")
        )
        return table

    def test_create_fails_if_table_exists(self, spark, table):
        with pytest.raises(AlreadyStoredError):
            table.create(spark.range(1))
        assert collect_sorted_rows(table.read()) == [(1, "a"), (2, "b")]

    def test_replace_from_same_table_preserves_earlier_snapshot(self, table):
        before_df = table.read()
        after_df = table.replace(
            before_df.filter("id = 2"), partition_by=["id"], marks=[2005]
        )
        assert (
            collect_sorted_rows(before_df),
            collect_sorted_rows(after_df),
            table.marks(),
        ) == (
            [(1, "a"), (2, "b")],
            [(2, "b")],
            [2005],
        )

    def test_rows_can_be_appended_to_a_partitioned_table(self, table):
        df = table.replace(table.read(), partition_by=["id"])
        assert collect_sorted_rows(table.append(df.select("text", "id"))) == sorted(
            collect_sorted_rows(df) * 2
        )

    def test_compacting_appends_preserves_rows_and_marks(self, table, monkeypatch):
        monkeypatch.setattr(store, "_UNMERGED_LAYERS", 3)
        df = table.read()
        for batch_id in range(3):
            appended_df = table.append(df, marks=[batch_id])
        assert (collect_sorted_rows(appended_df), table.marks()) == (
            sorted(collect_sorted_rows(df) * 4),
            [0, 1, 2],
        )
        assert len({Path(file).parent for file in appended_df.inputFiles()}) == 1

    def test_failed_writes_leave_table_unchanged(self, table):
        failing_df = inject_failure(table.read())
        for write in (table.replace, table.append, lambda df: table.upsert(df, ["id"])):
            with pytest.raises(Exception, match="stopped"):
                write(failing_df)
        assert collect_sorted_rows(table.read()) == [(1, "a"), (2, "b")]

    def test_only_unreferenced_folders_are_obsolete(self, table):
        previous_files = table.append(table.read()).inputFiles()
        assert table.obsolete_folders() == []
        table.replace(table.read())
        obsolete_names = {Path(folder).name for folder in table.obsolete_folders()}
        assert obsolete_names == {Path(file).parent.name for file in previous_files}

    def test_compaction_preserves_upserts_and_deletes(self, spark, table):
        expected = {1: "a", 2: "b"}
        for step in range(11):
            upsert_id, delete_id = step % 4, (step + 2) % 5
            updates_df = create_local_df(
                spark, [(str(step), upsert_id)], "text string, id int"
            )
            deletes_df = (
                create_local_df(spark, [(delete_id,)], "id int")
                if delete_id != upsert_id
                else None
            )
            expected = {
                key: text for key, text in expected.items() if key != delete_id
            } | {upsert_id: str(step)}
            assert collect_sorted_rows(
                table.upsert(updates_df, ["id"], deletes=deletes_df)
            ) == sorted(expected.items())

    def test_small_upserts_are_compacted_without_rewriting_base_files(
        self, spark, tmp_path, monkeypatch
    ):
        monkeypatch.setattr(store, "_UNMERGED_LAYERS", 2)
        table = StoredTable(spark, str(tmp_path), keep_versions=2)
        df = spark.range(5000).selectExpr("id", "md5(string(id)) AS text")
        base_files = set(table.create(df).inputFiles())
        for key in range(6):
            updates_df = create_local_df(spark, [(key, "new")], "id long, text string")
            current_df = table.upsert(
                updates_df, ["id"], deletes=df.filter(df.id == 100 + key)
            )
        assert base_files < set(current_df.inputFiles())
        assert (current_df.count(), current_df.filter("text = 'new'").count()) == (
            4994,
            6,
        )
        assert len(list(tmp_path.glob("rows-*"))) <= 5

    def test_append_succeeds_after_upserts_are_fully_compacted(
        self, table, monkeypatch
    ):
        monkeypatch.setattr(store, "_UNMERGED_LAYERS", 1)
        compacted_df = table.upsert(table.read(), ["id"])
        assert collect_sorted_rows(table.append(compacted_df)) == sorted(
            collect_sorted_rows(compacted_df) * 2
        )

    def test_retention_removes_only_versions_from_same_writer(self, spark, table):
        existing_df = table.read()
        writer = StoredTable(spark, table.path, keep_versions=2)
        versions = [writer.replace(spark.range(size)) for size in range(1, 6)]
        assert [version.count() for version in (existing_df, *versions[-2:])] == [
            2,
            4,
            5,
        ]
        assert len(list(Path(table.path).glob("rows-*"))) == 3

    def test_replayed_batches_are_skipped(self, table):
        df = table.read()
        for batch_id in (0, 0, 1, 1, 0):
            appended_df = table.append(df, batch=batch_id)
        assert (appended_df.count(), table.marks(), table.obsolete_folders()) == (
            6,
            [],
            [],
        )

    def test_reading_one_bucket_skips_most_rows(self, spark, tmp_path):
        table = StoredTable(spark, str(tmp_path), bucket_by="id")
        table.create(spark.range(1_000_000))
        bucket_df = table.read(collect_bucket_ids(spark.range(7, 8), "id"))
        assert (7,) in collect_sorted_rows(bucket_df)
        assert count_scanned_rows(bucket_df) <= 50_000

    def test_append_fails_on_schema_mismatch_or_uncompacted_upserts(self, spark, table):
        with pytest.raises(ValueError, match="id, text"):
            table.append(spark.range(1))
        table.upsert(table.read(), ["id"])
        with pytest.raises(ValueError, match="merged by"):
            table.append(table.read())

    def test_only_committed_versions_become_current(self, spark, tmp_path):
        with new_version(spark, str(tmp_path)) as committed_path:
            with pytest.raises(FileNotFoundError):
                current_version_path(spark, str(tmp_path))
        with pytest.raises(InterruptedError), new_version(spark, str(tmp_path)):
            raise InterruptedError
        assert current_version_path(spark, str(tmp_path)) == committed_path


class TestDatabase:
    def test_overwrite_requires_replace_flag_and_successful_load(self, spark):
        db = Database.from_settings(spark)
        df = create_local_df(
            spark,
            [(-5, "", math.nan), (None, None, 1.5), (10**12, " é ", None)],
            "id bigint, text string, x double",
        )
        db.write(spark.range(3), "guarded", replace=True)
        with pytest.raises(AlreadyStoredError):
            db.write(df, "guarded")
        with pytest.raises(Exception, match="stopped"):
            db.write(
                df.withColumn("text", F.raise_error("stopped").cast("string")),
                "guarded",
                replace=True,
            )
        assert collect_sorted_rows(db.read("guarded", "id")) == [(0,), (1,), (2,)]
        db.write(df, "guarded", replace=True)
        assert collect_sorted_rows(db.read("guarded", "id")) == [
            (None, None, 1.5),
            (-5, "", None),
            (10**12, " é ", None),
        ]

    def test_jdbc_url_and_credentials_come_from_settings(self, spark):
        # The JDBC URL and credentials are dummy test values.
        dummy_settings = {
            database.URL_SETTING: "jdbc:example:nowhere",
            database.CREDENTIAL_SETTINGS["password"]: "not-real",
        }
        with settings(spark, dummy_settings):
            db = Database.from_settings(spark)
        assert (db.url, db.credentials) == (
            "jdbc:example:nowhere",
            {"password": "not-real"},
        )
        assert "not-real" not in repr(db)
        with pytest.raises(ValueError, match="plain SQL name"):
            db.read("x; DROP TABLE y", "id")


class TestSharedFolder:
    def test_materialize_writes_to_configured_checkpoint_dir(self, spark, tmp_path):
        workspace.shared_folder(spark)
        with settings(
            spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
        ):
            with settings(spark, {workspace.CHECKPOINT_SETTING: str(tmp_path)}):
                files = workspace.materialize(spark.range(3)).inputFiles()
        assert files and all(str(tmp_path) in file for file in files)

    def test_materialized_context_deletes_temp_table_on_exit(self, spark):
        with workspace.materialized(spark.range(3)) as df:
            file = Location(spark, df.inputFiles()[0])
            assert file.exists() and df.count() == 3
        assert not file.exists()

    def test_materialized_steps_delete_intermediate_results(self, spark):
        files = []

        def add_one(df, materialize):
            files.extend(df.inputFiles() + materialize(df).inputFiles())
            return df.selectExpr("id + 1 AS id")

        assert collect_sorted_rows(
            workspace.apply_materialized_steps(spark.range(1), [add_one] * 3)
        ) == [(3,)]
        assert files and not any(Location(spark, file).exists() for file in files)

    def test_cluster_session_never_falls_back_to_local_storage(self):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        cluster_session = SimpleNamespace(sparkContext=context, conf={})
        with pytest.raises(RuntimeError, match=workspace.CHECKPOINT_SETTING):
            workspace.shared_folder(cluster_session)
        with pytest.raises(RuntimeError, match=database.URL_SETTING):
            Database.from_settings(cluster_session)
