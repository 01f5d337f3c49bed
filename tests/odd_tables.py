"""Small synthetic input tables that cover edge cases for the tests."""

import math
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

DIMS = 208
HUGE_ID = 2**62
LINES_SCHEMA = pa.schema(
    {"file_id": pa.int64(), "line_no": pa.int64(), "line": pa.string()}
)
SCHEMAS = {
    "ratings": pa.schema(
        {
            "user_id": "int64",
            "movie_id": "int64",
            "rating": "float64",
            "rated_at": "int64",
        }
    ),
    "movies": pa.schema({"movie_id": "int64", "title": "string", "genres": "string"}),
    "score_requests": pa.schema(
        {
            "request_id": "int64",
            "user_id": "int64",
            "movie_id": "int64",
            "requested_at": pa.timestamp("us", "UTC"),
        }
    ),
    "tracks": pa.schema(
        {"track_id": "int64"}
        | dict.fromkeys(["subset", "genre_top", "title", "notes"], "string")
    ),
    "track_features": pa.schema(
        {"track_id": "int64", "batch_no": "int32", "features": pa.list_(pa.float64())}
    ),
    "feature_names": pa.schema(
        {"dim": "int64"} | dict.fromkeys(["feature", "statistic", "band"], "string")
    ),
    "rating_lines": LINES_SCHEMA,
    "movie_lines": LINES_SCHEMA,
    "feature_lines": LINES_SCHEMA,
    "track_files": pa.schema({"file_id": "int64", "body": "string"}),
}
MOVIE_IDS = [-HUGE_ID, -3, 0, *range(1, 40), HUGE_ID]
USER_IDS = [-7, *range(1, 160), HUGE_ID + 1]


def write(data_dir: Path, **overrides: list) -> str:
    """Write all tables to ``data_dir`` as Parquet; ``overrides`` replaces rows by table name."""
    rng = np.random.default_rng(7)
    centres = _generate_cluster_centres(rng)
    features = _make_track_feature_rows(rng, centres)
    tables = {
        "ratings": _ratings(rng),
        "movies": _generate_movies(),
        "score_requests": _generate_score_requests(rng),
        "tracks": _make_track_rows([row[0] for row in features]),
        "track_features": features,
        "feature_names": [
            (dim, "tone", "mean", f"{dim:03}") for dim in range(DIMS) if dim % 9
        ],
        "rating_lines": _generate_rating_lines(rng),
        "movie_lines": numbered(
            ["movieId,title,genres", '1,"New, The",Chase', "77,Extra,", "x,y,z"]
        ),
        "feature_lines": _make_feature_csv_lines(rng, centres),
        "track_files": [
            (1, ",set,track\n,subset,genre_top\n5,small,Folk\nbad,small,Folk")
        ],
    } | overrides
    for name, rows in tables.items():
        schema = SCHEMAS[name]
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def numbered(*files: list[str]) -> list[tuple]:
    """Return a ``(file_id, line_no, line)`` row for each line of each file, numbered from 1."""
    return [
        (file_id, line_no, line)
        for file_id, lines in enumerate(files, start=1)
        for line_no, line in enumerate(lines, start=1)
    ]


def make_feature_header(dims: int = DIMS) -> list[str]:
    dim_labels = "".join(f",{dim:03}" for dim in range(dims))
    return [
        "feature" + ",tone" * dims,
        "statistics" + ",mean" * dims,
        "number" + dim_labels,
        "track_id" + "," * dims,
    ]


def format_feature_line(track_id: int | str, vector) -> str:
    return ",".join(map(str, [track_id, *vector]))


def _ratings(rng):
    rows = []
    for user in USER_IDS:
        user_factors = rng.normal(size=3)
        for i, movie in enumerate(MOVIE_IDS):
            if user in (-7, 1) or i < 4 or rng.random() < 0.3:
                raw_rating = 3 + 1.2 * user_factors[i % 3] + 0.4 * rng.normal()
                rating = (
                    3.0
                    if movie == 9
                    else float(np.clip(round(2 * raw_rating) / 2, 0.5, 5))
                )
                rows.append(
                    (user, movie, rating, 43_200 * int(rng.integers(-400, 400)))
                )
    rows += [rows[0]] * (len(rows) // 2)
    rows += [
        (user, movie, 0.5, rated_at) for user, movie, _, rated_at in rows[10:400:13]
    ]
    rows += [
        (user, movie, 1.0, rated_at + 1) for user, movie, _, rated_at in rows[5:900:17]
    ]
    invalid = [None, math.nan, math.nan, math.inf, 0.0, -1.0, 3.7, 5.5]
    rows += [(1, 1, rating, 10**9) for rating in invalid] + [
        (999, 2, None, 5),
        (998, 555, 4.0, 5),
    ]
    return rows


def _generate_movies():
    genres = [
        "Chase",
        "Chase|Farce",
        "Farce|Farce|",
        " Farce|chase",
        "(no genres listed)",
        "Été",
    ]
    genre_overrides = {5: None, 6: "", 7: "|"}
    catalog_ids = [movie for movie in MOVIE_IDS if movie != 8] + [500]
    return [
        (
            movie,
            None if i % 7 == 0 else f"Title {i % 9}",
            genre_overrides.get(movie, genres[i % 6]),
        )
        for i, movie in enumerate(catalog_ids)
    ] + [(501, "Never rated", "Unheard")]


def _generate_score_requests(rng):
    users = [*USER_IDS[:30], None, 12345]
    movies = [*MOVIE_IDS, None, 54321]
    pairs = [(users[rng.integers(32)], movies[rng.integers(45)]) for _ in range(120)]
    pairs += [(1, 2)] * 60 + [(None, 2), (1, None), (12345, 2)]
    rows = [(i, *pair, 1_735_700_000_000_000 + i) for i, pair in enumerate(pairs)]
    return rows + rows[::5]


def _generate_rating_lines(rng):
    valid_lines = [
        f"{rng.choice(USER_IDS[:60])},{rng.choice(MOVIE_IDS)},"
        f"{rng.integers(1, 11) / 2},{43_200 * rng.integers(-600, 600)}"
        for _ in range(250)
    ]
    edge_cases = [
        '"2","3","4.5","99999999"\r',
        " 2 , 4 , 4 , -1 ",
        "2,5,3.7,1",
        "2,5,4.0",
        "",
        "2;5;4;1",
    ]
    edge_cases += [
        f"{2**63},1,4.0,1",
        "4000,1,2.0,7",
        "4000,2,3.0,7",
        "4000,2,3.5,7",
        "2,6,NaN,1",
    ]
    header = "userId,movieId,rating,timestamp"
    return numbered(
        ["\ufeff" + header, *valid_lines],
        [header + "\r", *edge_cases, *valid_lines[:9]],
    )


def _generate_cluster_centres(rng):
    centres = rng.normal(size=(20, DIMS))
    centres[:, 192:] = 5000 + 600 * centres[:, 192:]
    return centres


def _generate_vector(rng, centre, spread=1.0):
    stddevs = np.where(np.arange(DIMS) < 192, 0.7, 110)
    vector = centre + spread * rng.normal(size=DIMS) * stddevs
    vector[[59, *range(180, 192)]] = 0.1
    return vector.round(3).tolist()


def _make_track_feature_rows(rng, centres):
    rows = []
    for i in range(260):
        batch = i * 4 // 260
        centre = centres[rng.integers(11 + 3 * batch)]
        vector = _generate_vector(rng, centre, spread=5 if i % 40 == 0 else 1)
        rows.append((3 * i - 50, (0, 1, 5, 9)[batch], vector))
    rows += [(HUGE_ID + i, (0, 1, 9)[i % 3], rows[1][2]) for i in range(130)]
    valid_vector = rows[2][2]
    invalid_vectors = [None, [], valid_vector[1:], [*valid_vector, 1.0]]
    invalid_vectors += [
        [*valid_vector[1:], value] for value in (None, math.nan, math.inf, -math.inf)
    ]
    return rows + [(2000 + i, 3, vector) for i, vector in enumerate(invalid_vectors)]


def _make_track_rows(track_ids):
    subsets = ["small", "small", "large", "Small", None]
    genres = [
        "Rock",
        "Rock",
        "Rock",
        "Folk",
        "rock",
        "Others",
        "Été",
        "Zouk",
        None,
        None,
        "",
    ]
    return [
        (track_id, subsets[i % 5], genres[i % 11], None, None)
        for i, track_id in enumerate([*track_ids[7:], 3000, 3001])
    ]


def _make_feature_csv_lines(rng, centres):
    vectors = [
        _generate_vector(rng, centres[i % 20], 1 + i % 7 // 6 * 5) for i in range(40)
    ]
    valid_lines = [
        format_feature_line(5000 + i, vector) for i, vector in enumerate(vectors)
    ]
    raw_values = ["", " ", "NaN", "-inf", "1d", "1e999", "0x10", " 2.5e+1 ", ".5"]
    edge_cases = [
        format_feature_line(6000 + i, [value, *vectors[0][1:]])
        for i, value in enumerate(raw_values)
    ]
    edge_cases += [
        format_feature_line(track_id, vectors[1])
        for track_id in (5000, -50, 2000, "t7", 2**63, " 7000 ")
    ]
    edge_cases += ["", format_feature_line(7001, vectors[2][1:]), valid_lines[3]]
    return numbered(
        make_feature_header() + valid_lines,
        [line + "\r" for line in make_feature_header() + edge_cases],
    )
