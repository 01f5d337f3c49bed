"""Tests for CSV loading with schema inference. The corrupted lines are synthetic test data."""

import csv
import io

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reeltone import cli
from reeltone.plans import loading, loading_sql
from reeltone.sources import inferred_csv
from reeltone.sources.inferred_csv import ParsedCsv
from reeltone.sources.scratch import create_small_dataframe
from reeltone.sources.tables import LINES_SCHEMA
from tests import odd_tables
from tests.support import assert_tables_equal, get_physical_plan, rows, run_duckdb_sql

FILES = [
    [
        "\ufeffid,price,note\r",
        '1,2.5,"a, ""b"" \\"\r',
        " +2 ,3,",
        "",
        "id,price,note",
        "x,1e999, ",
    ],
    [
        "note,extra,id,id",
        "n,7,3,ignored",
        f'"",7,{2**63},',
        "too,few",
        'n,7,"4,',
        'a"b,7,5,',
    ],
    ['id,"price', "6,1"],
    ["id,price"],
]


def make_lines_df(spark, *files):
    return create_small_dataframe(
        spark, LINES_SCHEMA, *zip(*odd_tables.numbered(*files), strict=True)
    )


@pytest.mark.parametrize("limits", ["spark", "tight_limits"])
def test_resolves_columns_by_header_and_quarantines_invalid_data(
    spark, request, limits
):
    request.getfixturevalue(limits)
    parsed = ParsedCsv.parse(make_lines_df(spark, *FILES))

    assert rows(parsed.schema().drop("stored_as")) == [
        (0, "id", "bigint", 3, 5, 0, 4, 2),
        (1, "price", "double", 2, 3, 0, 2, 1),
        (2, "note", "string", 2, 5, 2, 0, 0),
        (3, "extra", "bigint", 1, 2, 0, 2, 0),
    ]
    assert rows(parsed.table()) == [
        (1, 2, 1, 2.5, 'a, "b" \\', None),
        (1, 3, 2, 3.0, None, None),
        (1, 6, None, None, " ", None),
        (2, 2, 3, None, "n", 7),
        (2, 3, None, None, None, 7),
    ]
    assert rows(parsed.rejected()) == [
        (1, 6, "id", "x", "not_a_bigint"),
        (1, 6, "price", "1e999", "not_a_double"),
        (2, 3, "id", str(2**63), "not_a_bigint"),
        (2, 4, None, "too,few", "wrong_width"),
        (2, 5, None, 'n,7,"4,', "bad_quoting"),
        (2, 6, None, 'a"b,7,5,', "bad_quoting"),
        (3, 1, None, 'id,"price', "bad_quoting"),
        (3, 2, None, "6,1", "no_header"),
    ]
    for output_df in (parsed.table(), parsed.cells(), parsed.rejected()):
        assert "Exchange" not in get_physical_plan(output_df)


def test_type_inference_requires_strict_majority_unless_type_is_declared(spark):
    lines = [
        "tie,most,exponent,blank,loose,zip,forced",
        "1,1,1,,NaN,01067,x",
        "2,2,1E2,,1d,20095,x",
        "a,e.,,,inf,,x",
        "b,,,,1,,7",
    ]
    parsed = ParsedCsv.parse(
        make_lines_df(spark, lines), {"zip": "string", "forced": "double"}
    )
    assert [data_type for _, data_type in parsed.table().dtypes[2:]] == [
        "string",
        "bigint",
        "double",
        "string",
        "string",
        "string",
        "double",
    ]
    assert rows(parsed.select(code=["postcode", "zip"]))[0] == (1, 2, "01067")
    with pytest.raises(ValueError, match="no file has a column Zip"):
        parsed.select(code=["Zip"])
    with pytest.raises(ValueError, match="date"):
        ParsedCsv.parse(make_lines_df(spark, lines), {"zip": "date"})


def test_conflicting_and_unusual_headers_get_unique_column_names(store, tmp_path):
    (tmp_path / "a.csv").write_text(
        'id,ID,,line_no,a.b `c`,"x,y",id_2\n1,2,3,4,5,6,07\n'
    )
    cli.main(
        ["load-csv", f"{tmp_path}/a.csv", store.folder.path, "--types", "id_2=string"]
    )
    assert store.table("records").read().first().asDict() == {
        "file_id": 1,
        "line_no": 2,
        "id": 1,
        "ID_2": 2,
        "unnamed": 3,
        "line_no_2": 4,
        "a.b `c`": 5,
        "x,y": 6,
        "id_2_2": "07",
    }
    assert rows(store.table("records_rejected").read()) == []


def test_multiline_fields_load_after_unclosed_quote(store, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        b'n,text\r\n1,"cut off\r\n2,"two\r\n3,lines"\r\n4,plain\r\n'
    )
    cli.main(
        [
            "load-csv",
            f"{tmp_path}/a.csv",
            store.folder.path,
            "--multi-line",
            "--name",
            "a",
        ]
    )
    assert rows(store.table("a").read(), "n", "text") == [
        (2, "two\r\n3,lines"),
        (4, "plain"),
    ]
    assert rows(store.table("a_rejected").read(), "line_no", "reason") == [
        (2, "bad_quoting")
    ]


def test_files_without_headers_raise_descriptive_error(spark, monkeypatch):
    monkeypatch.setattr(inferred_csv, "MAX_COLUMNS", 3)
    with pytest.raises(ValueError, match="header lines"):
        ParsedCsv.parse(make_lines_df(spark, ["1,2"], ["3,4"]))


@settings(max_examples=3, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(-(2**63), 2**63 - 1), st.text('a é",\\')), min_size=30
    )
)
def test_records_round_trip_in_either_column_order(spark, records):
    files = []
    for step in (1, -1):
        body = io.StringIO()
        csv.writer(body).writerows(
            record[::step] for record in [("n", "text"), *records]
        )
        files.append(body.getvalue().split("\n"))
    loaded = rows(ParsedCsv.parse(make_lines_df(spark, *files)).table())
    assert [row[2:] for row in loaded] == [(n, text or None) for n, text in records] * 2


def test_queries_match_reference_sql_on_mixed_schemas_and_empty_input(
    spark, tmp_path, store
):
    data_dir = odd_tables.write(
        tmp_path, rating_lines=odd_tables.numbered(*FILES), movie_lines=[]
    )
    cells = loading.inferred_csv_load(spark, data_dir, store.folder.path).toArrow()
    assert_tables_equal(cells, run_duckdb_sql(loading_sql.INFERRED_CSV_LOAD, data_dir))
    schema = loading.inferred_csv_schema(spark, data_dir).toArrow()
    assert_tables_equal(
        schema, run_duckdb_sql(loading_sql.INFERRED_CSV_SCHEMA, data_dir)
    )
    table_names = [
        "rating_lines",
        "rating_lines_schema",
        "rating_lines_rejected",
        "movie_lines",
    ]
    assert [store.table(name).read().count() for name in table_names] == [5, 4, 8, 0]
