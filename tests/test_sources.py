"""Test CSV, JSON and table I/O. The edge-case and malformed inputs are synthetic."""

import csv
import io
import random
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from platewatch.jobs.publish import export_timelines
from platewatch.plans import ingestion, ingestion_sql
from platewatch.schema import OPTIONAL_FIELDS, RECORD_FIELDS
from platewatch.session import SEGMENT_ROWS
from platewatch.sources.csv_files import read_export
from platewatch.sources.csv_lines import split_headers_and_records
from platewatch.sources.json_records import parse_payloads
from platewatch.sources.paths import MissingInputError, StoragePath
from platewatch.sources.scratch import materialize, materialize_and_clean_up
from platewatch.sources.tables import read_stage, table_path, write_stage, write_stages
from tests.support import (
    assert_same_rows,
    configured,
    make_records,
    make_table,
    get_physical_plan,
    run_sql,
    values,
)


def generate_edge_case_strings(count: int) -> list[str]:
    rng = random.Random(3)
    tokens = ['"', '""', ",", "\\", '\\"', "\n", "\n\n", "\r", "\r\n", *" \t#é寿0"]
    tokens += ["\0", "\x85", "\u2028", "\ufeff", "🍜"]
    return tokens + [
        "".join(rng.choices(tokens, k=rng.randint(2, 5))) for _ in range(count)
    ]


def test_export_parsing_matches_python_csv_module(spark, data_dir):
    rows = [
        {name: value or None for name, value in zip(RECORD_FIELDS, record)}
        for text in pq.read_table(table_path(data_dir, "export_files"))[
            "csv_text"
        ].to_pylist()
        for record in list(csv.reader(io.StringIO(text)))[1:]
        if record
    ]
    raw = pa.Table.from_pylist(
        rows, pa.schema(dict.fromkeys(RECORD_FIELDS, pa.string()))
    )
    expected = run_sql(
        data_dir, ingestion_sql.cleaned("SELECT DISTINCT * FROM raw"), raw=raw
    )
    assert_same_rows(ingestion.ingest_export_files(spark, data_dir), expected)


@pytest.fixture(params=["whole", "split"])
def any_file_size(request, spark):
    """Run the test with each file read by one task, then with files split across tasks."""
    limits = {SEGMENT_ROWS: 200, "spark.sql.files.maxPartitionBytes": 1000}
    with configured(spark, limits if request.param == "split" else {}):
        yield


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_read_export_preserves_field_values(spark, tmp_path, any_file_size, quoting):
    texts = generate_edge_case_strings(500)
    with open(tmp_path / "export.csv", "w", newline="") as file:
        writer = csv.writer(file, quoting=quoting, lineterminator="\n")
        writer.writerow(["CAMIS", "Dba", "VIOLATION DESCRIPTION"])
        writer.writerows(
            [f"{index:04d}", text, text] for index, text in enumerate(texts)
        )
    export_df = read_export(spark, str(tmp_path))
    assert values(export_df, "dba", "violation_description", by="camis") == list(
        zip(texts, texts)
    )


def test_read_export_handles_short_blank_and_crlf_lines(spark, tmp_path, any_file_size):
    (tmp_path / "a.csv").write_bytes(b"CAMIS,DBA,BORO\r\n1,ONE,Bronx\r\n\r\n2\r\n")
    (tmp_path / "b.csv").write_bytes(b'Camis,Dba\n3,""\n')
    (tmp_path / "c.csv").write_bytes(b"camis,dba,boro\n")
    export_df = read_export(spark, str(tmp_path))
    assert export_df.columns == [
        "camis",
        "dba",
        "boro",
        *OPTIONAL_FIELDS,
        "absent_fields",
    ]
    assert values(export_df, "camis", "dba", "boro", by="camis") == [
        ("1", "ONE", "Bronx"),
        ("2", None, None),
        ("3", None, None),
    ]


def test_quote_in_unquoted_field_is_literal(spark, tmp_path, any_file_size):
    (tmp_path / "a.csv").write_text(
        'CAMIS,DBA\n1,12" PIZZA\n2,PLAIN\n3,SUBS 6"\n4,"TWO\nLINES"\n'
    )
    names = values(read_export(spark, str(tmp_path)), "dba", by="camis")
    assert names == ['12" PIZZA', "PLAIN", 'SUBS 6"', "TWO\nLINES"]


@pytest.mark.parametrize("split_bytes", [7, 2**20])
def test_crlf_and_truncated_files_parse_identically_for_any_split_size(
    spark, tmp_path, split_bytes
):
    (tmp_path / "crlf.csv").write_bytes(b'\xef\xbb\xbfCAMIS,BORO\r\n1,"A\r\nB"\r\n')
    (tmp_path / "lf.csv").write_bytes(b"\n\nCAMIS,BORO\n2,Bronx\r\n")
    (tmp_path / "cut.csv").write_bytes(b'CAMIS,BORO\n3,"Bronx\n')
    with configured(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        assert (spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 3) == (
            split_bytes == 7
        )
        lines = (
            spark.read.text(str(tmp_path), lineSep="\n")
            .select("value", "_metadata")
            .toArrow()
        )
    _, records_df = split_headers_and_records(spark.createDataFrame(lines))
    actual = values(records_df.filter("record != ''"), "record", by="record")
    assert actual == ['1,"A\r\nB"\r', "2,Bronx\r", '3,"Bronx']


def test_trailing_carriage_returns_are_stripped_only_if_header_ends_in_crlf(
    spark, tmp_path
):
    (tmp_path / "crlf.csv").write_bytes(b'\xef\xbb\xbfCAMIS,BORO\r\n1,"A\r\nB"\r\n')
    (tmp_path / "lf.csv").write_bytes(b"\n\nCAMIS,BORO\n2,Bronx\r\n")
    (tmp_path / "cut.csv").write_bytes(b'CAMIS,BORO\n3,"Bronx\n')
    export_df = read_export(spark, str(tmp_path))
    assert values(export_df, "boro", by="camis") == ["A\r\nB", "Bronx\r", "Bronx"]


@pytest.mark.parametrize("folder", ["absent", ""])
def test_missing_export_raises_error_with_path(spark, tmp_path, folder):
    with pytest.raises(MissingInputError, match=f"No CSV export found at {tmp_path}"):
        read_export(spark, str(tmp_path / folder))


def test_timeline_export_round_trips(spark, tmp_path):
    rows = [
        {"dba": text, "location": text, "camis": index % 7 or None, "score": index / 7}
        for index, text in enumerate(generate_edge_case_strings(500))
    ]
    records_df = make_records(
        spark, [*rows, {"inspection_date": date(1900, 1, 1), "zipcode": "007"}]
    )
    export_timelines(records_df.limit(5), str(tmp_path))
    assert_same_rows(
        export_timelines(records_df, str(tmp_path)).drop("timeline_position"),
        records_df,
    )


def test_payload_must_be_exactly_one_complete_json_object(spark):
    valid_payloads = {
        '{"dba": "Caf\\u00e9", "extra": {"dba": "inner"}, "DBA": "other"}': "Café",
        ' {"broken": "x", "closed": false, "dba": "A"} ': "A",
        '{"dba": null}': None,
        "{}": None,
    }
    invalid_payloads = [
        *(
            '{"dba": "A"',
            '{"dba": "A',
            '{"dba": "A"} x',
            '{"dba": "A"}}',
            '{"dba": "A",}',
        ),
        *(
            '{"dba": "A"}{}',
            '{"dba": "A"},{}',
            '[{"dba": "A"}]',
            "{'dba': 'A'}",
            '{"dba": "\\q"}',
        ),
        *(
            '{"x": {"y": 1}',
            '{"x": NaN}',
            '"text"',
            '""',
            "7",
            "null",
            "[]",
            "busy",
            " ",
            "",
            None,
        ),
        *(
            '{"dba":"D"}],"closed":true} junk',
            '{"dba":"B"}],"x":[1',
            '{"dba":"B"},{"x":[1',
        ),
        *('{"dba":"B"}]', '{"dba":"B"},{"_seal":"guess"}]', '{"dba":"B"},{"_seal":"'),
    ]
    payloads_df = make_table(
        spark,
        "api_records",
        [{"payload": text} for text in [*valid_payloads, *invalid_payloads]],
    )
    parsed_df = parse_payloads(payloads_df).filter("is_record")
    names = values(parsed_df, "record_id", "dba", by="record_id")
    assert names == list(enumerate(valid_payloads.values(), 1))
    assert get_physical_plan(parsed_df.filter("dba > 'A'")).count("from_json") == 1


def test_table_partitioned_by_year_is_pruned_and_fully_overwritten(spark, tmp_path):
    records_df = make_records(
        spark, [{"inspection_date": date(year, 1, 1)} for year in (2023, 2024)]
    )
    stored_df = write_stage(records_df, str(tmp_path), by_year=True)
    assert "PartitionFilters: [isnotnull" in get_physical_plan(
        stored_df.filter("inspection_year = 2024")
    )
    assert write_stage(records_df.limit(1), str(tmp_path), by_year=True).count() == 1


def test_write_stage_does_not_overwrite_unrelated_files(spark, tmp_path):
    notes_path = tmp_path / "notes.txt"
    notes_path.write_text("keep me")
    for path in (tmp_path, notes_path):
        with pytest.raises(FileExistsError, match="Will not replace"):
            write_stage(spark.range(1), str(path))
    assert notes_path.read_text() == "keep me"


def test_failed_write_leaves_all_existing_tables_unchanged(spark, tmp_path):
    def make_builders(expr: str) -> dict:
        first_df = spark.range(len(expr))
        return {"a": lambda: first_df, "b": lambda: spark.range(1).selectExpr(expr)}

    write_stages(spark, make_builders("id"), str(tmp_path))
    with pytest.raises(PySparkException, match="made-up failure"):
        write_stages(
            spark,
            make_builders("int(raise_error('made-up failure')) AS id"),
            str(tmp_path),
        )
    assert [read_stage(spark, str(tmp_path / name)).count() for name in "ab"] == [2, 1]
    assert not list(tmp_path.glob(".*/draft-*"))


def test_failure_between_renames_leaves_previous_table_readable(
    spark, tmp_path, monkeypatch
):
    path = str(tmp_path / "table")
    original_move_to = StoragePath.move_to
    write_stage(spark.range(1), path)

    def fail_on_draft_move(source, target):
        if "draft-" in str(source):
            raise OSError("made-up storage failure")
        original_move_to(source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(StoragePath, "move_to", fail_on_draft_move)
        write_stage(spark.range(2), path)
    assert read_stage(spark, path).count() == 1
    assert write_stage(spark.range(3), path).count() == 3
    (backup_path,) = tmp_path.glob(".table.versions/replaced-*")
    assert len(pq.read_table(backup_path)) == 1


def test_read_stage_rejects_partially_written_table(spark, tmp_path):
    (tmp_path / "_temporary").mkdir()
    with pytest.raises(MissingInputError, match="never finished"):
        read_stage(spark, str(tmp_path))


def test_intermediate_tables_are_written_to_shared_checkpoint_dir(spark, tmp_path):
    reject_core_confs_key = "spark.sql.legacy.setCommandRejectsSparkCoreConfs"
    with configured(spark, {reject_core_confs_key: False}):
        with configured(spark, {"spark.checkpoint.dir": tmp_path}):
            files = materialize(spark.range(3), "example").inputFiles()
    assert files and all(str(tmp_path) in file for file in files)


def test_cleanup_deletes_intermediate_tables_and_keeps_input_and_result(spark):
    input_df = materialize(spark.range(3), "given")
    intermediate_dfs = []

    def build():
        intermediate_dfs.append(materialize(input_df.filter("id > 0"), "step"))
        return intermediate_dfs[0]

    def is_stored(df) -> bool:
        return StoragePath(spark, df.inputFiles()[0]).exists()

    result_df = materialize_and_clean_up(build, "result")
    assert (
        result_df.count() == 2
        and is_stored(input_df)
        and not is_stored(intermediate_dfs[0])
    )


@pytest.mark.parametrize(("compress", "suffix"), [(None, ".gz"), (False, ".csv")])
def test_large_timelines_are_compressed_by_default(
    spark, tmp_path, monkeypatch, compress, suffix
):
    monkeypatch.setattr("platewatch.jobs.publish.PLAIN_EXPORT_ROWS", 10)
    records_df = make_records(
        spark, [{"dba": text} for text in generate_edge_case_strings(100)]
    )
    exported_df = export_timelines(records_df, str(tmp_path), compress)
    assert_same_rows(exported_df.drop("timeline_position"), records_df)
    assert {file.suffix for file in tmp_path.glob("part-*")} == {suffix}
