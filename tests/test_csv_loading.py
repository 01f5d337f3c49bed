"""Tests for the CSV loaders. The corrupted lines are synthetic test data."""

import csv
import io
import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reeltone.jobs import inputs as job_inputs
from reeltone.plans import loading
from reeltone.sources import catalog_csv, feature_csv, track_csv
from reeltone.sources.files import join_quoted_lines, read_lines
from reeltone.sources.tables import LINES_SCHEMA, SCHEMAS
from tests import odd_tables
from tests.support import rows

FREE_TEXT = st.text(alphabet='ab é",\\\n\r', max_size=8)


def make_lines_df(spark, *files):
    return spark.createDataFrame(odd_tables.numbered(*files), LINES_SCHEMA)


def parse_reference_records(data_dir, table_name):
    """Yield each row with its fields from Python's strict CSV reader (None for invalid quoting)."""
    sort_keys = [("file_id", "ascending"), ("line_no", "ascending")]
    for row in (
        pq.read_table(f"{data_dir}/{table_name}.parquet").sort_by(sort_keys).to_pylist()
    ):
        try:
            yield row, next(
                csv.reader([row["line"].removeprefix("\ufeff")], strict=True)
            )
        except csv.Error:
            yield row, None


RATING_LINES = {
    "\ufeff1,2,3.5,4\r": "ok",
    '"1","2","3.50","4"': "ok",
    " 1 , +2 , 3.5 , 04 ": "ok",
    "1,2,3.5": "malformed",
    "1,2,3.5,4,": "malformed",
    "1;2;3.5;4": "malformed",
    '1,2,"3.5,4': "malformed",
    '1,2,"3"5,4': "malformed",
    " ": "malformed",
    ",2,3.5,4": "bad_integer",
    "1,2.0,9,4": "bad_integer",
    "1,2,3.5,2025-02-11": "bad_integer",
    f"{2**63},2,3.5,4": "bad_integer",
    "١,2,3.5,4": "bad_integer",
    "1,2,,4": "bad_rating",
    '1,2,"3,5",4': "bad_rating",
    "1,2,NaN,4": "bad_rating",
    "1,2,4d,4": "bad_rating",
    "1,2,3.7,4": "bad_rating",
    "1,2,0,4": "bad_rating",
}


def test_catalog_keeps_last_valid_line_per_movie(spark):
    first = [
        catalog_csv.HEADER,
        "1,Old,Chase",
        '" 2 ","""Été"", Un \\",A|B\r',
        "3,,",
        "",
    ]
    second = [
        "1, New ,Farce",
        '1,"Cut off',
        "1,Too,Many,Fields",
        "x,Bad id,",
        '4,"",""',
    ]
    loaded = catalog_csv.load_catalog_lines(make_lines_df(spark, first, second))

    assert rows(loaded.rows) == [
        (1, " New ", "Farce"),
        (2, '"Été", Un \\', "A|B"),
        (3, None, None),
        (4, None, None),
    ]
    assert rows(loaded.rejected, "line_no", "reason") == [
        (2, "malformed"),
        (3, "malformed"),
        (4, "bad_id"),
    ]


def test_catalog_merge_matches_python_csv_reader_and_is_idempotent(
    spark, data_dir, store
):
    movies = pq.read_table(f"{data_dir}/movies.parquet").to_pylist()
    stored = {movie["movie_id"]: (movie["title"], movie["genres"]) for movie in movies}
    merged = stored | {
        int(fields[0]): (fields[1] or None, fields[2] or None)
        for _, fields in parse_reference_records(data_dir, "movie_lines")
        if fields and len(fields) == 3 and fields[0].isdigit()
    }

    def get_change_type(movie_id):
        if movie_id not in stored:
            return "inserted"
        return "unchanged" if stored[movie_id] == merged[movie_id] else "updated"

    first_run = rows(loading.catalog_csv_load(spark, data_dir, store.folder.path))
    assert first_run == [
        (movie_id, *merged[movie_id], get_change_type(movie_id))
        for movie_id in sorted(merged)
    ]
    second_run = rows(loading.catalog_csv_load(spark, data_dir, store.folder.path))
    assert second_run == [(*movie[:3], "unchanged") for movie in first_run]
    assert store.table("catalog").versions() == [0]


def test_ratings_upsert_is_idempotent(spark, odd_dir, store):
    first_run = rows(loading.ratings_upsert(spark, odd_dir, store.folder.path))
    second_run = rows(loading.ratings_upsert(spark, odd_dir, store.folder.path))
    assert second_run == [(*rating[:4], "unchanged") for rating in first_run]
    assert store.table("current_ratings").versions() == [0, 1]


def test_invalid_feature_lines_are_rejected_entirely(spark):
    header = ["feature,tone,tempo", "statistics,std,mean", "number,01", "track_id,,"]
    data = [
        "2,1.5, -5e-1 \r",
        "3,oops,1",
        "5,,1",
        "7,NaN,1",
        "8,1d,1",
        "9,1e999,1",
        "t,1,1",
        "4,1",
        "",
    ]
    lines_df = make_lines_df(
        spark, header + data, ["a,b", "c,d", "e,f", "track_id,", "2,.5"]
    )
    loaded = feature_csv.load_feature_lines(lines_df)

    assert rows(loaded.rows) == [(1, 5, 2, [1.5, -0.5]), (2, 5, 2, [0.5])]
    reasons = [reason for _, reason in rows(loaded.rejected, "line_no", "reason")]
    assert reasons == ["bad_cell"] * 5 + ["bad_id", "wrong_width", "empty_line"]
    assert rows(feature_csv.column_names(lines_df)) == [
        (1, 0, "tone_std_01"),
        (2, 0, "b_d_f"),
    ]


def load_tracks(spark, *bodies):
    files_df = spark.createDataFrame(
        list(enumerate(bodies, start=1)), SCHEMAS["track_files"]
    )
    return track_csv.load_track_records(track_csv.split_into_records(files_df))


def test_track_columns_are_resolved_by_two_level_header(spark):
    first_body = (
        "\ufeff,album,track,set\r\n,title,title,subset\r\ntrack_id,,,\r\n"
        '1,Album,"Two\n9,x,y,z\r\n""lines"" \\",small\r\n'
        ' 2 ,,7" single,\r\n\r\nx,a,b,c\r\n3,a,b,c,d\r\n,a,b,c'
    )
    loaded = load_tracks(
        spark, first_body, ",track\n,genre_top\n1,Folk\n1,Folk\n", "", "only,one,record"
    )

    assert rows(loaded.rows.drop("record_no")) == [
        (1, 1, "small", None, 'Two\n9,x,y,z\r\n"lines" \\'),
        (1, 2, None, None, '7" single'),
        (2, 1, None, "Folk", None),
        (2, 1, None, "Folk", None),
    ]
    assert rows(loaded.rejected, "reason") == [
        ("bad_id",),
        ("bad_id",),
        ("wrong_width",),
    ]


@pytest.mark.parametrize("later_quote", [False, True])
def test_both_readers_reject_only_the_line_with_an_unclosed_quote(
    spark, store, tmp_path, later_quote
):
    # Track 2's title is deliberately truncated; a mid-field quote much later must not close it.
    titles = {1: "two\nlines"} | {n: f"title {n}" for n in range(3, 5003)}
    titles[4000] += '" single' * later_quote
    unquoted_lines = "".join(f"{n},{title}\n" for n, title in titles.items() if n > 1)
    body = f',track\n,title\n1,"two\nlines"\n2,"cut off\n{unquoted_lines}'
    (tmp_path / "tracks.csv").write_text(body)

    loaded = load_tracks(spark, body)
    from_file_df = job_inputs.read_tracks(store, str(tmp_path / "tracks.csv"))
    for tracks_df, rejected_df in (
        loaded,
        (from_file_df, store.table("rejected_track_records").read()),
    ):
        assert rows(tracks_df, "track_id", "title") == list(titles.items())
        assert rows(rejected_df) == [(1, 4, '2,"cut off', "open_quote")]


def test_records_after_unclosed_quote_load_regardless_of_file_size(spark):
    def make_body(padding):
        unquoted_lines = "".join(f"{n},title{padding}\n" for n in range(500))
        return f',track\n,title\n-1,"cut off\n{unquoted_lines}500,"Quoted, The"\n501,last\n'

    loaded = load_tracks(spark, make_body(""), make_body("x" * 35_000))
    assert rows(loaded.rows, "file_id", "track_id") == [
        (f, n) for f in (1, 2) for n in range(502)
    ]
    assert (
        rows(loaded.rejected, "record", "reason") == [('-1,"cut off', "open_quote")] * 2
    )


def test_unclosed_quote_before_and_within_multiline_records(spark):
    body = (
        ',track,set\n,title,subset\n1,"cut off\n2,"",a\n3,"two\n9,x,y\nlines",b\n'
        '4,"whole\nfield","cut off\n5,plain,c\n6,"""Quoted""",d\n7,"cut off again\n8,last,e'
    )
    loaded = load_tracks(spark, body)
    assert rows(loaded.rows, "track_id", "title") == [
        (2, None),
        (3, "two\n9,x,y\nlines"),
        (5, "plain"),
        (6, '"Quoted"'),
        (8, "last"),
    ]
    assert [
        (text[0], reason) for text, reason in rows(loaded.rejected, "record", "reason")
    ] == [(track_id, "open_quote") for track_id in "147"]


def parse_records_sequentially(body):
    """Split a CSV body into records, scanning one field at a time.

    A quote whose match is on a later line and is not followed by a delimiter or the end of the
    input is treated as unclosed, so its record ends with the current line.
    """
    records, start, pos = [], 0, 0
    while pos <= len(body):
        quoted = re.compile(r'"(?:[^"]|"")*+"').match(body, pos)
        terminator = quoted and re.compile(r",|\r?(\n|\Z)").match(body, quoted.end())
        if quoted and (terminator or "\n" not in quoted[0]):
            pos = quoted.end()
        elif body.startswith('"', pos):
            pos = re.compile("[^\n]*").match(body, pos).end()
        pos = re.compile("[^,\n]*").match(body, pos).end() + 1
        if body[pos - 1 : pos] != ",":
            records.append(body[start : pos - 1])
            start = pos
    return records


def test_random_quoting_matches_sequential_parser(spark, tight_limits):
    rng = random.Random(0)
    tokens = ['"', '"', '""', ',"', '",', ",", "a", "\n", '\n"', "\r\n", "b\n" * 20]
    bodies = ["".join(rng.choices(tokens, k=120)) for _ in range(25)]
    records_df = join_quoted_lines(
        make_lines_df(spark, *(body.split("\n") for body in bodies))
    )
    assert rows(records_df) == odd_tables.numbered(
        *map(parse_records_sequentially, bodies)
    )


@pytest.mark.parametrize("ending", ["\n", "\r\n", ",small\n"])
def test_large_well_formed_multiline_record_loads_as_one_track(spark, ending):
    n_extra_cols = ending.count(",")
    title = "\n".join(
        f"{n},{'x' * 2**16}{',large' * n_extra_cols}" for n in range(10, 270)
    )
    assert len(title) > 16 * 2**20
    header = f",track{',set' * n_extra_cols}\n,title{',subset' * n_extra_cols}\n"
    loaded = load_tracks(spark, f'{header}1,"{title}"{ending}2,short{ending}')
    assert rows(loaded.rows, "track_id") == [(1,), (2,)]
    assert rows(loaded.rows, "title") == [(title,), ("short",)]
    assert rows(loaded.rejected) == []


def test_id_with_byte_order_mark_is_rejected(spark):
    lines_df = make_lines_df(
        spark, ["\ufeffa,b", "c,d", "e,f", "track_id,", "\ufeff2,0.5", "3,0.5\r"]
    )
    loaded = feature_csv.load_feature_lines(lines_df)
    assert rows(loaded.rejected, "line_no", "reason") == [(5, "bad_id")]
    assert (
        rows(loaded.rows)
        == rows(feature_csv.extract_vectors(lines_df, 1))
        == [(1, 6, 3, [0.5])]
    )


def test_parses_very_long_quoted_field(spark):
    title = 'ab"",\n' * 100_000
    loaded = load_tracks(spark, f',track\n,title\n1,"{title}"\n2,short')
    assert rows(loaded.rows, "title") == [(title.replace('""', '"'),), ("short",)]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(FREE_TEXT, FREE_TEXT), min_size=40, max_size=60))
def test_track_records_round_trip(spark, texts):
    body = io.StringIO()
    records = [(track_id, *pair) for track_id, pair in enumerate(texts)]
    csv.writer(body).writerows(
        [("", "set", "track"), ("", "subset", "title"), *records]
    )
    loaded = rows(
        load_tracks(spark, body.getvalue()).rows, "track_id", "subset", "title"
    )
    assert loaded == [
        (track_id, subset or None, title or None) for track_id, subset, title in records
    ]


def test_sample_tracks_match_python_csv_reader(spark, sample_dir):
    expected = []
    for file in pq.read_table(f"{sample_dir}/track_files.parquet").to_pylist():
        groups, names, *records = csv.reader(io.StringIO(file["body"], newline=""))
        for record in records:
            if len(record) == len(groups) and record[0].strip().isdigit():
                fields = dict(zip(zip(groups, names, strict=True), record, strict=True))
                values = (
                    fields.get(header) or None
                    for header in track_csv.COLUMN_HEADERS.values()
                )
                expected.append((file["file_id"], int(record[0]), *values))
    assert Counter(rows(loading.track_metadata_load(spark, sample_dir))) == Counter(
        expected
    )


def test_records_spanning_line_chunks_are_joined(spark, tight_limits):
    rng = random.Random(0)
    fields = [
        "plain",
        "",
        '7" single',
        '"a,b"',
        '"\n"',
        '"x""\n"",y\n,""z"',
        '"' + "long\n" * 40 + '"',
    ]
    files = [
        [",".join(rng.choices(fields, k=3)) for _ in range(n)] for n in (150, 1, 30)
    ]
    lines_df = make_lines_df(
        spark, *("\n".join(records).split("\n") for records in files)
    )
    assert rows(join_quoted_lines(lines_df)) == odd_tables.numbered(*files)


@pytest.fixture
def small_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", 300)
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_lines_are_numbered_across_file_splits(spark, tmp_path, small_splits):
    files = [[f"line é{number}\r" for number in range(400)], ["only", "", "three"]]
    for name, lines in zip(("a b.csv", "c.csv"), files, strict=True):
        (tmp_path / name).write_bytes("\n".join(lines).encode())
    assert rows(read_lines(spark, str(tmp_path))) == odd_tables.numbered(*files)
