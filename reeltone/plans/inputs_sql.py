"""Common table expressions (CTEs) shared by the SQL equivalents of the queries."""

IS_VALID_RATING = "rating IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5)"
INTEGER = "[+-]?[0-9]+"
DECIMAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def latest(ratings: str) -> str:
    """Build SQL selecting the latest valid rating for each (user, movie) pair in ``ratings``."""
    return f"""
    SELECT user_id, movie_id, rating, rated_at FROM {ratings} WHERE {IS_VALID_RATING}
    QUALIFY row_number() OVER (
        PARTITION BY user_id, movie_id ORDER BY rated_at DESC, rating DESC) = 1"""


def correlations_sql(ratings: str) -> str:
    """Build SQL for the co-rating count and Pearson correlation of modelled movies in ``ratings``.

    Each movie pair appears in both orders.
    """
    return f"""
    SELECT movie_a, movie_b, n_common,
           CASE WHEN variances > 0 THEN covariance / sqrt(variances) END AS similarity
    FROM (
        SELECT a.movie_id AS movie_a, b.movie_id AS movie_b, count(*) AS n_common,
               count(*) * sum(a.rating * b.rating) - sum(a.rating) * sum(b.rating) AS covariance,
               (count(*) * sum(a.rating ** 2) - sum(a.rating) ** 2)
               * (count(*) * sum(b.rating ** 2) - sum(b.rating) ** 2) AS variances
        FROM {ratings} a JOIN {ratings} b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
        WHERE a.movie_id IN (SELECT movie_id FROM modelled)
          AND b.movie_id IN (SELECT movie_id FROM modelled)
        GROUP BY ALL)"""


def predictions_sql(history: str, targets: str) -> str:
    """Build CTEs that fit ``pairs`` on ``history`` and derive ``neighbors`` and ``predicted`` for ``targets``."""
    return f"""
pairs AS ({correlations_sql(history)}),
neighbors AS (
    SELECT t.user_id, t.movie_id, h.movie_id AS neighbor_id, h.rating AS neighbor_rating,
           n_common, similarity
    FROM (SELECT DISTINCT user_id, movie_id FROM {targets}) t
    JOIN {history} h ON h.user_id = t.user_id
    JOIN pairs ON movie_a = t.movie_id AND movie_b = h.movie_id AND similarity > 0),
predicted AS (
    SELECT t.*, coalesce(p.n, 0) AS n_neighbors, coalesce(p.mean, 0) AS prediction
    FROM {targets} t LEFT JOIN (
        SELECT user_id, movie_id, count(*) AS n,
               sum(similarity * neighbor_rating) / sum(similarity) AS mean
        FROM neighbors GROUP BY ALL) p USING (user_id, movie_id))"""


CATALOG = """
modelled AS (SELECT * FROM movies WHERE genres <> ''),
movie_genre AS (
    SELECT DISTINCT * FROM (
        SELECT movie_id, title, unnest(string_split(genres, '|')) AS genre FROM movies)
    WHERE genre <> '')"""

RATINGS = f"""{CATALOG},
kept AS ({latest("ratings")})"""

SPLIT = f"""{RATINGS},
marked AS (SELECT *, md5('42:' || user_id || ':' || movie_id) < '1999999a' AS is_holdout FROM kept),
train AS (SELECT user_id, movie_id, rating FROM marked WHERE NOT is_holdout),
held_out AS (SELECT user_id, movie_id, rating FROM marked WHERE is_holdout)"""

DELIVERED_RATINGS = f"""
delivered AS (
    SELECT * FROM (
        SELECT try_cast(cells[1] AS BIGINT) AS user_id, try_cast(cells[2] AS BIGINT) AS movie_id,
               try_cast(cells[3] AS DOUBLE) AS rating, try_cast(cells[4] AS BIGINT) AS rated_at
        FROM (
            SELECT [trim(cell, e'" \\t\\r') FOR cell IN string_split(line, ',')] AS cells
            FROM rating_lines)
        WHERE regexp_full_match(
            array_to_string(cells, ','), '{INTEGER},{INTEGER},{DECIMAL},{INTEGER}'))
    WHERE COLUMNS(*) IS NOT NULL AND {IS_VALID_RATING})"""

IS_VALID_VECTOR = (
    "len(features) = 208 AND len([x FOR x IN features IF isfinite(x)]) = 208"
)

VECTORS = f"""
vectors AS (SELECT * FROM track_features WHERE {IS_VALID_VECTOR})"""

NEW_VECTORS = rf"""
parsed AS (
    SELECT file_id, line_no, try_cast(string_split(line, ',')[1] AS BIGINT) AS track_id,
           [try_cast(cell AS DOUBLE) FOR cell IN string_split(line, ',')[2:]] AS features
    FROM feature_lines
    WHERE line_no > 4 AND regexp_full_match(line, '\s*{INTEGER}\s*(,\s*{DECIMAL}\s*)*')),
fresh AS (
    SELECT * FROM parsed ANTI JOIN track_features USING (track_id)
    WHERE track_id IS NOT NULL AND {IS_VALID_VECTOR}
    QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY file_id, line_no) = 1)"""

MEMBERS = f"""{VECTORS},
centres AS (
    SELECT (row_number() OVER (ORDER BY batch_no, md5('42:' || track_id)) - 1)::INT AS cluster_id,
           track_id, features
    FROM vectors QUALIFY cluster_id < 16),
distances AS (
    SELECT v.track_id, cluster_id, list_distance(v.features, c.features) AS distance
    FROM vectors v, centres c),
members AS (
    SELECT * FROM vectors JOIN (
        SELECT * FROM distances
        QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY distance, cluster_id) = 1
    ) USING (track_id))"""

CELLS = f"""{MEMBERS},
cells AS (
    SELECT track_id, cluster_id, unnest(range(208))::INT AS dim, unnest(features) AS value
    FROM members),
positions AS (
    SELECT cluster_id, dim, min(value) < max(value) AS varies, stddev_pop(value) AS deviation,
           CASE WHEN min(value) < max(value) THEN avg(value) ELSE min(value) END AS mean
    FROM cells GROUP BY ALL),
means AS (SELECT cluster_id, list(mean ORDER BY dim) AS mean FROM positions GROUP BY ALL),
radial AS (
    SELECT cluster_id, track_id, list_distance(features, mean) AS distance
    FROM members JOIN means USING (cluster_id))"""
