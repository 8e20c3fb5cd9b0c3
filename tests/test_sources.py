"""Tests for file readers, schema validation, and loads with quarantine. All names and malformed lines are synthetic."""

import gzip
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Row
from pyspark.sql.types import StructType

from slopewise.plans import (
    bodies,
    measurements,
    pairs,
    people,
    points,
    purchases,
    students,
    users,
)
from slopewise.sources import files, json_schema
from slopewise.sources.formats import (
    filter_valid_records,
    parse_csv,
    parse_delimited,
    parse_pairs,
)
from slopewise.sources.loading import read_quarantine
from slopewise.sources.records import (
    MEASUREMENT,
    PERSON,
    PURCHASE,
    STUDENT,
    SchemaMismatchError,
    conform_to_schema,
)
from slopewise.storage.folders import Folder
from slopewise.storage.text_files import read_written_lines
from tests import odd_rows
from tests.support import (
    build_line_rows,
    assert_same_table,
    get_physical_plan,
    settings,
    write_tables,
)


def write_file(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text, encoding="utf-8", newline="")
    return str(path)


def test_csv_without_header_skips_blank_lines(spark, tmp_path):
    path = write_file(tmp_path / "plane.csv", 'd1,2,3,15\n"d ""2"", again",2, 5,16\n\n')
    assert files.read_csv(spark, path, MEASUREMENT).collect() == [
        ("d1", 2, 3, 15),
        ('d "2", again', 2, 5, 16),
    ]


def test_tab_separated_file(spark, tmp_path):
    path = write_file(tmp_path / "students.tsv", "Al\tArt, Media\t18\n")
    assert files.read_csv(spark, path, STUDENT, separator="\t").collect() == [
        ("Al", "Art, Media", 18)
    ]


def test_csv_header_must_match_schema_field_order(spark, tmp_path):
    valid_path = write_file(tmp_path / "a.csv", "name,age\nAl, 29\n")
    assert files.read_csv(spark, valid_path, PERSON, header=True).collect() == [
        ("Al", 29)
    ]
    with pytest.raises(Exception, match="header does not conform"):
        files.read_csv(
            spark,
            write_file(tmp_path / "b.csv", "age,name\n29,30\n"),
            PERSON,
            header=True,
        ).collect()


def test_csv_read_as_strings_fails_schema_validation(spark, tmp_path, odd_dir):
    raw_df = files.read_csv_as_text(
        spark, write_file(tmp_path / "a.csv", "name,age\nAl,29\n")
    )
    assert raw_df.collect() == [("Al", "29")]
    with pytest.raises(
        SchemaMismatchError, match="'age' is string and cannot become bigint"
    ):
        conform_to_schema(raw_df, PERSON)
    with pytest.raises(SchemaMismatchError, match="'id' is string.*'width' is string"):
        bodies.color_totals(bodies.body_csv_as_text(spark, odd_dir))


def test_json_file_with_missing_key(spark, tmp_path):
    path = write_file(tmp_path / "a.json", '{"name":"Al"}\n{"name":"Bo","age":30}\n')
    assert files.read_json(spark, path).columns == ["age", "name"]
    assert files.read_json(spark, path, PERSON).collect() == [("Al", None), ("Bo", 30)]


def test_conform_matches_columns_by_name_and_only_widens_types(spark):
    df = files.from_records(
        spark, [(29, True, "Al")], "AGE int, extra boolean, name string"
    )
    assert conform_to_schema(df, PERSON).dtypes == [
        ("name", "string"),
        ("age", "bigint"),
    ]
    with pytest.raises(
        SchemaMismatchError,
        match="'dept' is absent; column 'age' is bigint and cannot become int",
    ):
        conform_to_schema(conform_to_schema(df, PERSON), STUDENT)


def test_strict_conform_fails_on_a_missing_required_value(spark):
    df = files.from_records(
        spark, [("Al", None, None)], "name string, dept string, age int"
    )
    assert conform_to_schema(df, STUDENT).count() == 1
    with pytest.raises(Exception, match="required field 'age' is null"):
        conform_to_schema(df, STUDENT, strict=True).collect()


def test_parsers_validate_lines_against_custom_schema(spark):
    schema = StructType.fromDDL(
        "code string NOT NULL, size smallint, price double NOT NULL"
    )
    lines = ["a, 1,2", "a,,2", ",1,2", "a,99999,2", "a,1,", "a,1,2,3", " "]
    lines_df = files.from_values(spark, lines, "string").toDF("line")
    assert [row.status for row in parse_csv(lines_df, schema).collect()] == [
        "good"
    ] * 2 + ["bad"] * 4 + ["blank"]
    assert filter_valid_records(parse_delimited(lines_df, schema, ",")).collect() == [
        ("", 1, 2.0),
        ("a", 1, 2.0),
    ]
    with pytest.raises(SchemaMismatchError, match="'day'"):
        parse_csv(lines_df, StructType.fromDDL("day date"))


def test_text_lines_are_numbered_across_splits(spark, tmp_path):
    long_file_lines = [f"line {number}" for number in range(1, 501)]
    folder = tmp_path / "my files"
    write_file(folder / "sub dir" / "a+b 100%.TXT", "\n".join(long_file_lines))
    write_file(folder / "short.csv", "one\r\n\r\nthree\r\n")
    (folder / "packed.json.gz").write_bytes(gzip.compress(b"{}\n"))
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 700,
            "spark.sql.files.openCostInBytes": 1,
        },
    ):
        rows = files.read_text_lines(spark, str(folder)).collect()
    single_split_df = files.read_text_lines(spark, str(folder))
    assert "FileScan text" in get_physical_plan(single_split_df)
    assert sorted(single_split_df.collect()) == sorted(rows)
    assert [row.line_id for row in sorted(rows)] == list(range(1, 505))
    assert [row[1:] for row in sorted(rows)] == [
        ("packed.json.gz", "json", 1, "{}"),
        *(
            ("short.csv", "csv", number, line)
            for number, line in enumerate(["one", "", "three"], 1)
        ),
        *(
            ("sub dir/a+b 100%.TXT", "txt", number, line)
            for number, line in enumerate(long_file_lines, 1)
        ),
    ]


@pytest.mark.parametrize(
    "job, path, first_line, good_line",
    [
        (measurements.multivar_csv_load, "multivar_lines/a.csv", "", "a,1,2,3"),
        (pairs.pair_text_labelled_points, "pair_lines/a.txt", "", "1 2"),
        (points.point_text_load, "point_lines/a.data", " ", "1,2 3"),
        (people.people_text_load, "people_lines/a.txt", ",,", "Al, 29"),
        (people.people_csv_load, "people_lines/a.csv", "name,age", "Al,29"),
        (people.people_json_load, "people_lines/a.json", "", '{"age":29}'),
        (students.student_tsv_load, "student_lines/a.tsv", "", "Al\tLaw\t18"),
        (bodies.body_csv_load, "body_lines/a.csv", "any header", "1,1,2,3,oak,red"),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_load_jobs_read_directory_and_quarantine_bad_lines(
    spark, tmp_path, job, path, first_line, good_line
):
    write_file(tmp_path / path, f"{first_line}\n{good_line}\n\n?\n{good_line}\n")
    output = tmp_path / "output"
    assert job(spark, str(tmp_path), str(output)).count() == 2
    assert pq.read_table(output / "status=good")["line_no"].sort().to_pylist() == [2, 5]
    assert [row[1:] for row in read_quarantine(Folder(spark, output)).collect()] == [
        (path.split("/")[1], 4, "?")
    ]


def test_load_does_not_overwrite_existing_output(spark, odd_dir, tmp_path):
    existing_file = write_file(tmp_path / "precious.txt", "keep me")
    with pytest.raises(FileExistsError):
        students.student_tsv_load(spark, odd_dir, str(tmp_path))
    assert [str(path) for path in tmp_path.iterdir()] == [existing_file]


def test_text_export_round_trip_preserves_values(spark, odd_dir, tmp_path):
    result = (
        pairs.pair_standardized_export(spark, odd_dir, str(tmp_path / "export"))
        .dropna()
        .collect()
    )
    reloaded = filter_valid_records(
        parse_pairs(read_written_lines(Folder(spark, tmp_path / "export")))
    ).collect()
    assert sorted(reloaded) == sorted(row[1:] for row in result)

    index = pq.read_table(tmp_path / "export" / "_index").to_pydict()
    assert sorted(index["file_name"]) == sorted({row.file_name for row in result})
    (text_file,) = (tmp_path / "export").glob("bucket=*/data_set=good.txt-*/*.txt")
    assert [
        float(line.split(" ")[0]) for line in text_file.read_text().splitlines()
    ] == [1, 1, 3, 3, 4, 4, 5, 6, 6, 7]


def test_people_files_are_not_silently_skipped_by_extension(spark, tmp_path):
    for name in ("a.jsonl", "b.NDJSON", "c.json"):
        write_file(tmp_path / "people_lines" / name, '{"name":"Al","age":29}')
    write_file(tmp_path / "people_lines" / "d.csv", "name,age\nAl,29")
    assert people.people_json_load(spark, str(tmp_path)).count() == 3

    write_file(tmp_path / "people_lines" / "part-00000", '{"name":"Al","age":29}')
    with pytest.raises(ValueError, match="part-00000"):
        people.people_json_load(spark, str(tmp_path))
    assert people.people_json_load(spark, str(tmp_path), unknown_as="json").count() == 4
    assert people.people_count_by_age(
        spark, str(tmp_path), unknown_as="json"
    ).collect() == [(29, 4)]
    merged_df = people.people_sources_merge(spark, str(tmp_path), unknown_as="json")
    assert get_physical_plan(merged_df).count("FileScan") == 1
    assert merged_df.collect() == [("Al", 29, 0, 1, 4)]


def test_files_of_another_format_are_not_opened(spark, tmp_path):
    write_file(tmp_path / "people_lines" / "a.json", '{"name":"Al","age":29}')
    write_file(
        tmp_path / "people_lines" / "b.csv.gz",
        "opening this as a compressed file would fail",
    )
    assert people.people_json_load(spark, str(tmp_path)).collect() == [(1, "Al", 29)]
    assert people.people_text_load(spark, str(tmp_path)).isEmpty()


def test_schema_inference_rejects_too_many_keys(spark):
    lines_df = files.from_values(
        spark, [f'{{"by_id":{{"{number}":"a:b"}}}}' for number in range(300)], "string"
    )
    with pytest.raises(ValueError, match="too many for a table"):
        json_schema.parse_with_inferred_schema(lines_df.toDF("line"), max_keys=100)


def test_incomplete_users_are_quarantined(spark, odd_dir, tmp_path):
    users.user_records_conform(spark, odd_dir, str(tmp_path / "users"))
    assert sorted(pq.read_table(tmp_path / "users/status=good")["uid"].to_pylist()) == [
        1,
        2,
        5,
        6,
    ]
    quarantined = (
        pq.read_table(tmp_path / "users/status=bad")
        .sort_by("uid")["missing_fields"]
        .to_pylist()
    )
    assert quarantined == [
        "latitude,longitude",
        "longitude",
        "age,latitude,longitude,subscribed",
    ]


def test_user_schema_mismatch_reports_column_names(spark, tmp_path):
    pq.write_table(
        pa.table({"uid": [1], "age": [30.5]}), tmp_path / "user_profiles.parquet"
    )
    with pytest.raises(SchemaMismatchError, match="'email' is absent.*'age' is double"):
        users.user_records_conform(spark, str(tmp_path))


def test_inferred_table_includes_all_keys_and_nested_structs(spark, tmp_path):
    lines = [
        '{"name":"Al","age":29,"guardian":{"name":"Bo","age":60},"tags":["a"],"score":1,"mixed":1,"VOID":null}',
        '{"Name":"Cy","guardian":{"phone":{"home":true}},"tags":[],"score":1.5,"mixed":"one","a.b c":{}}',
        '{"cut":',
        "[1]",
    ]
    data_dir = write_tables(
        tmp_path, people_lines=build_line_rows({"a.json": lines}, with_file_type=True)
    )
    first, second = (
        row.asDict(True)
        for row in people.people_json_inferred_table(spark, data_dir).collect()
    )
    null_row = dict.fromkeys(
        [
            "line_id",
            "Name",
            "VOID",
            "a.b c",
            "age",
            "guardian",
            "mixed",
            "name_",
            "score",
            "tags",
        ]
    )
    assert first == null_row | {
        "line_id": -3,
        "age": 29,
        "guardian": {"age": 60, "name": "Bo", "phone": None},
        "mixed": "1",
        "name_": "Al",
        "score": 1.0,
        "tags": ["a"],
    }
    assert second == null_row | {
        "line_id": -2,
        "Name": "Cy",
        "a.b c": "{}",
        "guardian": {"age": None, "name": None, "phone": {"home": True}},
        "mixed": "one",
        "score": 1.5,
        "tags": [],
    }


def test_inferred_table_handles_arbitrary_keys_and_mixed_types(spark, odd_dir):
    df = people.people_json_inferred_table(spark, odd_dir)
    keys = [
        row.field_name for row in people.people_json_schema(spark, odd_dir).collect()
    ]
    assert sorted(name.rstrip("_") for name in df.columns) == sorted(["line_id", *keys])
    assert len(df.collect()) == 18


def test_inferred_table_matches_spark_json_reader(
    spark, sample_dir, empty_dir, tmp_path
):
    lines = people.people_lines(spark, sample_dir, "json").select("line").collect()
    path = write_file(tmp_path / "people.json", "\n".join(row.line for row in lines))
    expected = spark.read.json(path, mode="DROPMALFORMED")
    actual = people.people_json_inferred_table(spark, sample_dir).drop("line_id")
    assert actual.dtypes == expected.dtypes
    assert Counter(map(repr, actual.collect())) == Counter(
        map(repr, expected.collect())
    )
    assert people.people_json_inferred_table(spark, empty_dir).isEmpty()


def test_dataframe_api_and_sql_filters_match(spark, odd_dir):
    assert_same_table(
        people.people_over_fifty(spark, odd_dir, use_sql=False),
        people.people_over_fifty(spark, odd_dir),
    )
    assert Row(name="Al", age=29) in spark.sql("SELECT * FROM people").collect()


def test_preview_shows_three_stored_rows(spark, odd_dir, empty_dir):
    preview_df = purchases.purchase_preview(spark, odd_dir)
    assert preview_df.columns == PURCHASE.names
    row_counts = Counter(map(tuple, preview_df.collect()))
    assert row_counts.total() == 3 and row_counts <= Counter(
        row[:-1] for row in odd_rows.TABLES["purchases"]
    )
    assert purchases.purchase_preview(spark, empty_dir).isEmpty()
