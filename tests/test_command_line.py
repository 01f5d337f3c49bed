"""End-to-end CLI tests that run the jobs on CSV input. The malformed lines are synthetic."""

import csv
import logging
from collections import Counter

import pyarrow.parquet as pq
import pytest

from reeltone import cli
from reeltone.plans import prediction_sql, ratings_sql
from tests import brute_force as brute
from tests import odd_tables
from tests.support import assert_tables_equal, to_pandas_sorted, rows, run_duckdb_sql


@pytest.fixture(scope="module")
def files(odd_dir, tmp_path_factory):
    """Write the edge-case tables as CSV files and return their paths keyed by table name."""
    csv_dir = tmp_path_factory.mktemp("csv")

    def read_rows(name):
        return [
            tuple(row.values())
            for row in pq.read_table(f"{odd_dir}/{name}.parquet").to_pylist()
        ]

    records_by_table = {
        "movies": [
            ("movieId", "title", "genres"),
            *read_rows("movies"),
            ("bad id", "", ""),
        ],
        "ratings": [
            ("userId", "movieId", "rating", "timestamp"),
            *read_rows("ratings"),
        ],
        "tracks": [
            ("", "set", "track", "track"),
            ("", "subset", "genre_top", "notes"),
            *(
                (*track[:3], 'two "lines"\n1,small,Rock,')
                for track in read_rows("tracks")
            ),
        ],
        "features": [
            *(line.split(",") for line in odd_tables.make_feature_header()),
            *(
                (track_id, *(vector or []))
                for track_id, _, vector in read_rows("track_features")
            ),
        ],
    }
    for name, records in records_by_table.items():
        with open(
            csv_dir / f"{name}.csv", "w", encoding="utf-8-sig", newline=""
        ) as file:
            csv.writer(file).writerows(records)
    return {name: str(csv_dir / f"{name}.csv") for name in records_by_table}


@pytest.fixture(autouse=True)
def progress_messages(caplog):
    caplog.set_level(logging.INFO, "reeltone")


def test_evaluate_job_in_default_and_in_sample_modes(
    spark, files, odd_dir, store, caplog
):
    command = ["evaluate", files["movies"], files["ratings"], store.folder.path]
    for options, sql in (
        ([], prediction_sql.EVALUATE_RECOMMENDER),
        (
            ["--fit-on-all", "--lower-ids-only"],
            prediction_sql.EVALUATE_RECOMMENDER_IN_SAMPLE,
        ),
    ):
        cli.main(command + options)
        expected = run_duckdb_sql(sql, odd_dir)
        assert_tables_equal(store.table("predictions").read().toArrow(), expected)

    assert spark.read.text(f"{store.folder.path}/report").count() == 2 * len(expected)
    assert f"{len(expected)} ratings are held out" in caplog.text
    assert caplog.text.count("common raters") == 20
    assert rows(store.table("rejected_movie_lines").read(), "reason") == [("bad_id",)]


def test_evaluate_job_resolves_columns_by_header(files, odd_dir, store, tmp_path):
    with open(files["ratings"], encoding="utf-8-sig") as source:
        reordered_lines = [
            ",".join([*reversed(record), "extra"]) for record in csv.reader(source)
        ]
    (tmp_path / "r.csv").write_text("\n".join(reordered_lines))
    cli.main(
        [
            "evaluate",
            files["movies"],
            f"{tmp_path}/r.csv",
            store.folder.path,
            "--by-header",
        ]
    )
    expected = run_duckdb_sql(prediction_sql.EVALUATE_RECOMMENDER, odd_dir)
    assert_tables_equal(store.table("predictions").read().toArrow(), expected)


def test_hierarchy_job(files, store):
    paths = [files["tracks"], files["features"], store.folder.path]
    cli.main(["hierarchy", *paths, "--all-tracks", "--ks", "2", "5"])
    assert rows(store.table("ward_merges").read(), "k") == [(k,) for k in range(1, 390)]
    cuts = store.table("ward_cuts").read().toPandas().groupby("k").cluster_id
    assert cuts.nunique().tolist() == [2, 5] and cuts.size().tolist() == [390, 390]


def test_genre_profile_job(files, odd_dir, store, caplog):
    paths = [files["tracks"], files["features"], store.folder.path]
    cli.main(["genre-profile", *paths, "--batch-rows", "200", "--k", "5"])

    tracks = brute.TrackVectors.read(odd_dir)
    members = store.table("cluster_members").read()
    assert [
        track_id for (track_id,) in rows(members, "track_id")
    ] == tracks.ids.tolist()
    assert rows(members.groupBy("batch_no").count()) == [(0, 200), (1, 190)]
    profile = store.table("genre_profile").read().toPandas()
    assert profile.n.sum() == sum(map(bool, tracks.genres))
    assert profile.groupby("cluster_id").pct.sum().to_numpy() == pytest.approx(100)
    assert "rejected_feature_lines: 8 in all" in caplog.text
    assert caplog.text.count("cluster sizes after batch") == 2


def test_select_k_job(files, store, caplog):
    cli.main(
        [
            "select-k",
            files["tracks"],
            files["features"],
            store.folder.path,
            "--ks",
            "3",
            "4",
        ]
    )
    scores = store.table("k_scores").read()
    assert rows(scores.groupBy("k").sum("n")) == [(3, 154), (4, 154)]
    assert f"the best k is {scores.where('is_best').first().k}" in caplog.text


def test_exemplars_job(files, store):
    cli.main(["exemplars", files["features"], store.folder.path, "--passes", "2"])
    assert store.table("exemplars").read().count() == 160
    assert store.table("scatter").read().count() == 390 + 16


def test_too_few_vectors_exits_with_error_message(store, tmp_path):
    (tmp_path / "few.csv").write_text(
        "\n".join([*odd_tables.make_feature_header(2), "1,0.5,2"])
    )
    with pytest.raises(SystemExit, match="at least 10 clean vectors"):
        cli.main(["exemplars", str(tmp_path / "few.csv"), store.folder.path])


def test_lists_and_runs_queries_by_name(odd_dir, store, capsys):
    cli.main(["list"])
    assert "movie_genres: List each movie" in capsys.readouterr().out
    cli.main(["query", "movie_genres", odd_dir, store.folder.path])
    assert_tables_equal(
        store.table("result").read().toArrow(),
        run_duckdb_sql(ratings_sql.MOVIE_GENRES, odd_dir),
    )


def test_query_accepts_options_and_reports_on_stored_clustering(odd_dir, store):
    cli.main(
        [
            "query",
            "assign_nearest",
            odd_dir,
            store.folder.path,
            "k=3",
            "threshold=900.5",
        ]
    )
    tracks = brute.TrackVectors.read(odd_dir)
    labels, distances = brute.nearest(tracks.vectors, tracks.seeds(3))
    members = to_pandas_sorted(store.table("result").read())
    assert (members.cluster_id == labels).all()
    assert (members.is_outlier == (distances > 900.5)).all()

    members_option = f"members={store.folder.path}/cluster_members"
    cli.main(
        ["query", "cluster_radius_density", odd_dir, store.folder.path, members_option]
    )
    assert rows(store.table("result").read(), "cluster_id", "n") == sorted(
        Counter(labels).items()
    )
