"""Tests for reading and writing CSV. All file contents are synthetic."""

from __future__ import annotations

import math
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException

from oddsmith.operators.profile import profile_fields, profile_table
from oddsmith.plans.csv_files import profile_csv
from oddsmith.plans.csv_files_sql import PROFILE_CSV
from oddsmith.sinks.csv import (
    create_run_folder,
    read_run_history,
    read_result,
    build_result_writer,
    run_folder,
    write_result,
)
from oddsmith.sources.csv import (
    conform_to_schema,
    infer_types,
    read_csv,
    read_raw_csv,
    compare_inferred_schemas,
)
from oddsmith.sources.uploads import find_malformed_lines, write_uploads_as_csv
from tests.support import assert_matches_sql, assert_same_rows

UPLOADS_SCHEMA = "file_id bigint, folder string, csv_text string"
ALL_TYPES_CSV = (
    "i,l,big,d,b,dt,ts,s,empty,mixed\n"
    "1,3000000000,123456789012345678901,1.5,true,2024-01-02,2024-01-02 03:04:05,x,,1\n"
    '2,4,5,NaN,FALSE,2024-02-03,2024-02-03,"a,b",,NA\n'
)


def write_csv_file(folder, text: str) -> str:
    path = folder / "input.csv"
    path.write_bytes(text.encode())
    return str(path)


def test_read_csv_infers_types_from_values(spark, tmp_path):
    df = read_csv(spark, write_csv_file(tmp_path, ALL_TYPES_CSV))
    assert_same_rows(
        df,
        [
            (1, 3000000000, Decimal(123456789012345678901), 1.5, True, date(2024, 1, 2))
            + (datetime(2024, 1, 2, 3, 4, 5), "x", None, "1"),
            (2, 4, Decimal(5), math.nan, False, date(2024, 2, 3))
            + (datetime(2024, 2, 3), "a,b", None, "NA"),
        ],
    )


def test_type_inference_requires_strict_formats(spark):
    expected = {
        "2147483647": "int",
        "-2147483649": "bigint",
        "+0000000000007": "int",
        "9223372036854775808": "decimal",
        "9" * 39: "double",
        ".5": "double",
        "1e2": "double",
        "True": "boolean",
        "2024-02-29": "date",
        **dict.fromkeys(
            ["12d", "1,5", " 7", "10:30", "2025-02-30", "Inf", "-", "٣"], "string"
        ),
    }
    raw_df = spark.createDataFrame(
        [tuple(expected)], [f"c{i}" for i in range(len(expected))]
    )
    assert list(infer_types(raw_df).values()) == list(expected.values())
    profile_rows = profile_fields(raw_df).orderBy("ordinal").collect()
    assert [row.data_type for row in profile_rows] == list(expected.values())


def test_declared_types_null_invalid_values_and_preserve_numeric_strings(
    spark, tmp_path, caplog
):
    path = write_csv_file(tmp_path, "id,bp,code\n1,120,007\n2,130.5,1\n")
    df = read_csv(spark, path, declared={"id": "bigint", "bp": "int", "code": "string"})
    assert df.dtypes == [("id", "bigint"), ("bp", "int"), ("code", "string")]
    assert_same_rows(df, [(1, 120, "007"), (2, None, "1")])
    assert "'bp'" in caplog.text


def test_single_pass_profile_matches_typed_table_profile(spark, tmp_path):
    path = write_csv_file(
        tmp_path, ALL_TYPES_CSV.replace("big", "big.one/a b") + "1,4,5,2,true\n"
    )
    assert_same_rows(
        profile_fields(read_raw_csv(spark, path)),
        profile_table(read_csv(spark, path)).collect(),
    )


def test_header_only_file_profiles_as_empty_string_columns(spark, tmp_path):
    profile_df = profile_fields(read_raw_csv(spark, write_csv_file(tmp_path, "a,b")))
    empty_stats = ("string", 0, 0, *[None] * 6)
    assert_same_rows(profile_df, [("a", 1, *empty_stats), ("b", 2, *empty_stats)])


def test_conform_to_schema_resolves_columns_by_name_and_counts_cast_failures(spark):
    rows = [("yes", "1.5", None), ("TRUE", "2", " x")]
    raw_df = spark.createDataFrame(rows, "b string, `n.1` string, t string")
    typed_df = conform_to_schema(
        raw_df, {"t": "string", "n.1": "int", "b": "boolean"}, "n_misfit"
    )
    assert_same_rows(typed_df, [(None, None, None, 2), (" x", 2, True, 0)])
    with pytest.raises(ValueError, match="lacks"):
        conform_to_schema(raw_df, {"absent": "int"})


def test_schema_comparison_reports_every_status(spark):
    train_df = spark.createDataFrame(
        [("1", "1", "1", "x")], ["same", "wider", "clash", "Only"]
    )
    test_df = spark.createDataFrame(
        [("NA", "1.5", "2", "x")] * 2, ["clash", "wider", "same", "only"]
    )
    assert_same_rows(
        compare_inferred_schemas(train_df, test_df),
        [
            ("same", "int", "int", "same", 0),
            ("wider", "int", "double", "compatible", 0),
            ("clash", "int", "string", "conflict", 2),
            ("Only", "string", None, "train_only", None),
            ("only", None, "string", "test_only", None),
        ],
    )


def test_write_uploads_as_csv_preserves_every_data_line(spark, tmp_path):
    csv_texts = ["a,b", "a,b\r\n1,2\r\n\r\n1,2", "a,b\n  \na,b\n3\n", "a,b\n4,5,6\n"]
    rows = [(i, "f", text) for i, text in enumerate(csv_texts)] + [(9, "other", "c\n7")]
    uploads_df = spark.createDataFrame(rows, UPLOADS_SCHEMA)
    path = write_uploads_as_csv(uploads_df.repartition(2), "f", str(tmp_path / "f"))
    assert_same_rows(
        read_raw_csv(spark, path),
        [("1", "2"), ("1", "2"), ("  ", None), ("a", "b"), ("3", None), ("4", "5")],
    )


def test_find_malformed_lines_respects_quotes_and_counts_empty_lines(spark):
    uploads_df = spark.createDataFrame(
        [(1, "f", 'a,b\r\n"x,y",1\r\n\r\n1,2,\r\nü')], UPLOADS_SCHEMA
    )
    assert_same_rows(
        find_malformed_lines(uploads_df),
        [(1, 4, "f", 3, 2, "1,2,"), (1, 5, "f", 1, 2, "ü")],
    )


def test_result_writer_overwrites_with_single_file_and_round_trips_numbers(
    spark, tmp_path
):
    rows = [
        (1, 1.234e-5),
        (2, math.nan),
        (3, None),
        (None, None),
        (4, math.inf),
        (5, 0.1 + 0.2),
    ]
    result_df = spark.createDataFrame(rows, "id bigint, `Heart Disease` double")
    path = tmp_path / "result"
    write_result(result_df.union(result_df), str(path), single_file=False)
    build_result_writer(result_df).mode("overwrite").save(str(path))
    (file,) = path.glob("*.csv")
    assert file.read_text().splitlines()[0] == "id,Heart Disease"
    assert_same_rows(read_result(spark, str(path)), rows)
    assert (
        read_result(spark, str(path)).where("id = 5").first().probability == 0.1 + 0.2
    )


def test_write_result_does_not_overwrite_existing_path(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_result(spark.createDataFrame([(1, 0.5)], ["id", "p"]), str(tmp_path))
    assert [file.read_text() for file in tmp_path.iterdir()] == ["keep"]


def test_run_history_includes_only_completed_runs(spark, tmp_path):
    base_dir = str(tmp_path)
    assert read_run_history(spark, base_dir).count() == 0
    for case_id, second in ((1, 5), (2, 6), (3, 6)):
        run_dir = run_folder(base_dir, datetime(2025, 3, 30, 2, 1, second))
        result_df = spark.createDataFrame([(case_id, 0.5)], ["id", "p"])
        build_result_writer(result_df).mode("overwrite").save(f"{run_dir}/output")
    incomplete_dir = tmp_path / "2025-04-01_00-00-00" / "output"
    incomplete_dir.mkdir(parents=True)
    (incomplete_dir / "part-0.csv").write_text("id,p\n4,0.5\n")
    assert_same_rows(
        read_run_history(spark, base_dir),
        [("2025-03-30_02:01:05", 1, 0.5), ("2025-03-30_02:01:06", 3, 0.5)],
    )


def test_create_run_folder_never_reuses_existing_folder(spark, tmp_path):
    for _ in range(3):
        create_run_folder(spark, str(tmp_path))
    assert len(list(tmp_path.iterdir())) == 3


def test_profile_is_empty_without_uploads(spark, small_dir, tmp_path):
    empty_df = spark.read.parquet(f"{small_dir}/csv_files.parquet").limit(0)
    empty_df.write.parquet(str(tmp_path / "csv_files.parquet"))
    assert_matches_sql(profile_csv(spark, str(tmp_path)), str(tmp_path), PROFILE_CSV)


def test_declared_types_skip_inference_when_warnings_are_disabled(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "cases.csv").write_text("age,ward\n51,7\nNA,b\n")
    declared_types = {"ward": "string", "age": "int"}
    expected = read_csv(spark, str(tmp_path), declared_types).collect()
    monkeypatch.delattr("oddsmith.sources.csv.infer_types")
    actual = read_csv(spark, str(tmp_path), declared_types, warn=False).collect()
    assert actual == expected == [(51, "7"), (None, "b")]
