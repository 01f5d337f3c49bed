"""Tests for row-level set difference and for the rating job on a caller-supplied holdout set."""

import logging
import math
import random

import pyarrow.parquet as pq
import pytest

from reeltone import cli
from reeltone.jobs import supplied_holdout
from reeltone.operators.difference import SetDifference
from reeltone.plans import prediction, prediction_sql
from reeltone.sources.scratch import create_small_dataframe
from reeltone.sources.tables import SCHEMAS
from tests import odd_tables
from tests.support import assert_tables_equal, rows, run_duckdb_sql

RATING_ROWS = [
    (user, movie, float(user), 0) for user in (1, 2, 3) for movie in (10, 20)
]
RATING_ROWS += [
    (4, 10, 4.0, 0),
    (4, 20, 5.0, 9),
    (4, 20, 5.0, 9),
    (4, 20, 4.0, 1),
    (5, 10, 2.0, 0),
]
RATING_ROWS += [(5, 20, 1.0, None), (6, 10, None, 0), (6, 20, None, 0)]
HOLDOUT_ROWS = [
    (4, 20, 5.0, 9),
    (5, 20, 1.0, None),
    (5, 20, 4.0, 7),
    (None, 20, 3.0, 0),
] * 2
HOLDOUT_ROWS += [(6, 10, None, 0)]
EXPECTED_SCORED_ROWS = [
    (None, 20, 3.0, 0, False, False, 0, 0.0, 100.0),
    (4, 20, 5.0, 9, True, True, 1, 4.0, 20.0),
    (5, 20, 1.0, None, True, False, 1, 2.0, 100.0),
    (5, 20, 4.0, 7, False, False, 1, 2.0, 50.0),
]


def table(spark, schema, records):
    return create_small_dataframe(
        spark, schema, *zip(*records, strict=True)
    ).repartition(3)


def test_set_difference_matches_python_sets_with_duplicates_and_nulls(spark):
    rng = random.Random(0)
    column_values = [None, 1, 2], [None, math.nan, 0.0, -0.0, 0.5], [None, "", "a"]
    left, right = (
        [tuple(map(rng.choice, column_values)) for _ in range(n)] for n in (60, 25)
    )

    def normalize(records):
        return [repr(tuple(record)).replace("-0.0", "0.0") for record in records]

    left_df = table(
        spark, "value_1 bigint, removes double, `a.b` string", left + left[:1] * 500
    )
    schema = "extra int, `a.b` string, removes double, value_1 int"
    difference = SetDifference.of(
        left_df, table(spark, schema, [(0, *row[::-1]) for row in right])
    )

    left, right = set(normalize(left)), set(normalize(right))
    assert sorted(normalize(difference.remaining().collect())) == sorted(left - right)
    matched_df = difference.removals("found").filter("found").drop("found")
    assert sorted(normalize(matched_df.collect())) == sorted(left & right)
    counts = difference.n_remaining, difference.n_removals, difference.n_matched
    assert counts == (len(left - right), len(right), len(left & right))
    with pytest.raises(ValueError, match="removes"):
        SetDifference.of(left_df, left_df.drop("removes"))


@pytest.mark.parametrize("seal_leaks", [False, True])
def test_job_produces_expected_results_on_known_input(spark, store, caplog, seal_leaks):
    caplog.set_level(logging.INFO, "reeltone")
    ratings_df, holdout_df = (
        table(spark, SCHEMAS["ratings"], records)
        for records in (RATING_ROWS, HOLDOUT_ROWS)
    )
    movies_df = table(
        spark, SCHEMAS["movies"], [(10, None, "Chase"), (20, None, "Farce")]
    )
    scored_df = supplied_holdout.run(
        ratings_df, holdout_df, movies_df, store, seal_leaks
    )

    assert rows(scored_df) == [
        (*row[:5], row[5] and not seal_leaks, *row[6:]) for row in EXPECTED_SCORED_ROWS
    ]
    visible_rows = rows(store.table("visible_ratings").read())
    assert len(visible_rows) == 10 and set(visible_rows) == set(RATING_ROWS) - set(
        HOLDOUT_ROWS
    )
    assert "5 holdout rows, 3 of them stored; 10 ratings stay visible" in caplog.text
    assert spark.read.text(f"{store.folder.path}/report").count() == len(
        EXPECTED_SCORED_ROWS
    )


@pytest.mark.parametrize("holdout_format", ["csv", "parquet"])
def test_job_accepts_input_columns_in_any_order(spark, store, tmp_path, holdout_format):
    def write_csv(name, header, records):
        lines = (",".join(map(str, [*record[::-1], "?"])) for record in records)
        (tmp_path / name).write_text("\n".join([header, *lines]).replace("None", ""))
        return str(tmp_path / name)

    movies_path = write_csv(
        "movies", "genres,title,movieId,year", [(10, 1917, "War"), (20, 300, "War")]
    )
    ratings_path = write_csv(
        "log",
        "timestamp,rating,movieId,userId,device",
        [*RATING_ROWS, (7, 10, "five", 0)],
    )
    if holdout_format == "csv":
        holdout_path = write_csv(
            "holdout", "rated_at,rating,movie_id,user_id,fold", HOLDOUT_ROWS
        )
    else:
        holdout_path = str(tmp_path / "holdout")
        schema = "userId int, movieId int, rating float, rated_at int"
        table(spark, schema, HOLDOUT_ROWS).write.parquet(holdout_path)

    paths = [movies_path, ratings_path, holdout_path, store.folder.path]
    cli.main(["evaluate-holdout", *paths, "--holdout-format", holdout_format])
    assert rows(store.table("predictions").read()) == EXPECTED_SCORED_ROWS
    assert rows(store.table("rejected_rating_cells").read(), "text") == [("five",)]


def test_holdout_of_stored_rows_matches_reference_sql_without_broadcasts(
    spark, odd_dir, tmp_path, tight_limits
):
    stored_rows = pq.read_table(f"{odd_dir}/ratings.parquet").to_pylist()[::7]
    lines = [",".join(map(str, row.values())) for row in stored_rows]
    lines += [f"1,2,4.0,{rated_at}" for rated_at in range(300)]
    data_dir = odd_tables.write(tmp_path, rating_lines=odd_tables.numbered(lines))
    expected = run_duckdb_sql(prediction_sql.EVALUATE_SUPPLIED_HOLDOUT, data_dir)
    assert len(expected.group_by(["was_stored", "leaks"]).aggregate([])) >= 3
    assert_tables_equal(
        prediction.evaluate_supplied_holdout(spark, data_dir).toArrow(), expected
    )
