"""Tests for CSV I/O, line validation, labelled sources and persisted outputs."""

import csv
import math
import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskframe.sources import stored
from riskframe.sources.csv_files import read_csv, write_csv
from riskframe.sources.csv_lines import validate_lines
from riskframe.sources.stored import FeatureManifest, VersionedTable
from riskframe.sources.tables import read_labelled
from tests.comparison import assert_same_rows
from tests.made_up import EDGE_CASE_STRINGS

ID_TEXT_SCHEMA = "id bigint, text string"


@pytest.fixture
def output(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path / "not" / "yet" / "there"))


def test_csv_round_trip_is_lossless_except_for_null_tokens(spark, table, tmp_path):
    numbers = [
        0.1 + 0.2,
        1e-320,
        1.7976931348623157e308,
        math.inf,
        -math.inf,
        math.nan,
        None,
    ]
    rows = [
        (text, number, text)
        for text in [*EDGE_CASE_STRINGS, None]
        for number in numbers
    ]
    source_df = table("first string, number double, last string", rows)
    write_csv(source_df, str(tmp_path / "csv"))

    def normalise_missing(value):
        return None if value in ("", "NA", "NaN") or value != value else value

    reloaded_df = read_csv(spark, str(tmp_path / "csv"), source_df.schema)
    assert_same_rows(
        reloaded_df.collect(), [map(normalise_missing, row) for row in rows]
    )


def test_written_csv_is_readable_by_other_tools(table, tmp_path):
    write_csv(
        table(ID_TEXT_SCHEMA, enumerate(EDGE_CASE_STRINGS)).coalesce(1),
        str(tmp_path / "csv"),
    )
    with next(tmp_path.glob("csv/*.csv")).open(newline="", encoding="utf-8") as file:
        header, *lines = csv.reader(file, strict=True)
    assert header == ["id", "text"]
    assert [text for _, text in lines] == EDGE_CASE_STRINGS


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_schema_is_inferred_from_all_rows(spark, tmp_path, line_end):
    content = "whole,gappy,real,dirty\n1,2,3,4\n5,NA,-inf,many\n"
    (tmp_path / "a.csv").write_text(content, newline=line_end)
    df = read_csv(spark, str(tmp_path))
    assert [data_type for _, data_type in df.dtypes] == [
        "bigint",
        "double",
        "double",
        "string",
    ]
    assert_same_rows(df.collect(), [(1, 2.0, 3.0, "4"), (5, None, -math.inf, "many")])


@pytest.mark.parametrize("content", ["text,id\na,1\n", "id,text\nword,a\n"])
def test_read_csv_raises_on_schema_mismatch(spark, tmp_path, content):
    (tmp_path / "a.csv").write_text(content)
    with pytest.raises(Exception, match="FAILED_READ_FILE|CAST_INVALID_INPUT"):
        read_csv(spark, str(tmp_path), StructType.fromDDL(ID_TEXT_SCHEMA)).collect()


def test_line_validation_reports_the_first_failing_rule(table):
    # Synthetic lines, most of them deliberately malformed.
    expected = {
        '1,"a,""b""",2e3': ("accepted", None, None),
        '1,"' + '"",' * 200_000 + '",-inf': ("accepted", None, None),
        "": ("skipped", None, None),
        "id,text,amount": ("skipped", None, None),
        'x,"open': ("rejected", "quoting", None),
        '1,a"b,2': ("rejected", "quoting", None),
        "x,a": ("rejected", "field_count", None),
        f"{2**63},a,b": ("rejected", "bad_number", "id"),
        ",a, 2": ("rejected", "bad_number", "amount"),
        '"NA",a,2': ("rejected", "missing_id", None),
    }
    lines_df = table("line_text string", [(line,) for line in expected])
    results = validate_lines(
        lines_df, StructType.fromDDL(f"{ID_TEXT_SCHEMA}, amount double"), "id"
    ).collect()
    assert [(row.verdict, row.reason, row.bad_column) for row in results] == list(
        expected.values()
    )
    assert results[0].record == (1, 'a,"b"', 2000.0)
    assert results[1].record == (1, '",' * 200_000, -math.inf)


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json", "csv"])
def test_label_becomes_the_last_column(spark, table, tmp_path, file_format):
    path = str(tmp_path / "source")
    table("grade string, id bigint", [("Good", 1)]).write.save(
        path, file_format, header=True
    )
    df = read_labelled(spark, path, "grade", file_format)
    assert (df.columns, df.collect()) == (["id", "target"], [(1, "Good")])
    with pytest.raises(ValueError, match="rating"):
        read_labelled(spark, path, "rating", file_format)


def test_reading_a_missing_table_raises_a_clear_error(output):
    with pytest.raises(FileNotFoundError, match="run its job first"):
        output.read()


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_overwrite_replaces_rows_and_append_adds_rows(output, table, file_format):
    output.overwrite(table(ID_TEXT_SCHEMA, [(1, "old")]), file_format)
    output.append(table(ID_TEXT_SCHEMA, [(2, "old")]))
    output.overwrite(table(ID_TEXT_SCHEMA, [(3, "new")]), file_format)
    output.append(table("text string, id bigint", [("more", 3)]))
    assert_same_rows(output.read().collect(), [(3, "new"), (3, "more")])


@pytest.mark.parametrize("n_stored", [0, 5000], ids=["small base", "large base"])
def test_upserts_keep_the_latest_row_across_compactions(
    output, table, monkeypatch, n_stored
):
    monkeypatch.setattr(stored, "MAX_CHANGE_SETS", 2)
    expected = dict.fromkeys(range(n_stored), "stored")
    output.overwrite(table(ID_TEXT_SCHEMA, expected.items()))
    for step, keys in enumerate([[1, 2, None], [2, -3], [None, 2], [4], [1]]):
        changes = dict.fromkeys(keys, f"step {step}")
        output.upsert(table(ID_TEXT_SCHEMA, changes.items()), ["id"])
        expected |= changes
        assert_same_rows(output.read().collect(), expected.items())
        assert len(output.require().folders) <= 3
    was_rewritten = output.require().base > 1
    assert was_rewritten == (n_stored == 0)


def test_failed_write_preserves_the_previous_version(output, table):
    df = table(ID_TEXT_SCHEMA, [(1, "kept")])
    output.overwrite(df)
    with pytest.raises(RuntimeError), output.publish() as version_dir:
        df.withColumn("text", F.lit("half")).write.parquet(version_dir)
        raise RuntimeError("stopped before publishing")
    assert output.read().collect() == [(1, "kept")]
    output.append(table(ID_TEXT_SCHEMA, [(2, "later")]))
    assert_same_rows(output.read().collect(), [(1, "kept"), (2, "later")])


def test_output_with_a_missing_directory_is_stale(output, table):
    output.overwrite(table(ID_TEXT_SCHEMA, [(1, "base")]), source="feed")
    output.upsert(table(ID_TEXT_SCHEMA, [(2, "change")]), ["id"])
    assert output.is_built_from("feed") and not output.is_built_from("another feed")
    shutil.rmtree(output.require().folders[0])
    assert not output.is_built_from("feed")


def test_manifest_has_one_name_per_line(spark, tmp_path):
    manifest = FeatureManifest(spark, str(tmp_path))
    manifest.overwrite(["stale"])
    manifest.overwrite(["b", "a"])
    assert (
        Path(manifest.require().newest_folder, "features.txt").read_text() == "b\na\n"
    )
    assert manifest.read() == ["b", "a"]
