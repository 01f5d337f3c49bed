"""SQL equivalents of the queries in :mod:`reeltone.plans.similarity`."""

from reeltone.plans.inputs_sql import (
    DELIVERED_RATINGS,
    RATINGS,
    correlations_sql,
    latest,
)

_PAIRS = f"""{RATINGS},
pairs AS ({correlations_sql("kept")})"""

MOVIE_SIMILARITY = f"WITH {_PAIRS} SELECT * FROM pairs WHERE movie_a < movie_b"

APPROX_MOVIE_SIMILARITY = (
    f"{MOVIE_SIMILARITY} AND n_common >= 100 AND similarity IS NOT NULL"
)

POSITIVE_NEIGHBORS = f"""
WITH {_PAIRS}
SELECT movie_a AS movie_id, movie_b AS neighbor_id, n_common, similarity
FROM pairs WHERE similarity > 0"""

SIMILARITY_BY_SUPPORT = f"""
WITH {_PAIRS}
SELECT (2 ** floor(log2(n_common)))::BIGINT AS min_common, count(*) AS n_pairs,
       count(similarity) AS n_defined, count(*) FILTER (similarity > 0) AS n_positive,
       count(*) FILTER (round(abs(similarity), 9) = 1) AS n_perfect,
       avg(similarity) AS mean_similarity, stddev_pop(similarity) AS stddev_similarity
FROM pairs WHERE movie_a < movie_b GROUP BY min_common"""

NEIGHBOR_COVERAGE = f"""
WITH {_PAIRS}
SELECT movie_id, count(movie_b) AS n_co_rated, count(*) FILTER (similarity > 0) AS n_positive,
       count(*) FILTER (similarity < 0) AS n_negative,
       count(movie_b) - count(similarity) AS n_undefined,
       coalesce(sum(similarity) FILTER (similarity > 0), 0) AS positive_weight
FROM modelled LEFT JOIN pairs ON movie_a = movie_id GROUP BY movie_id"""

TOP_SIMILAR_PAIRS = f"""
WITH {_PAIRS}
SELECT (row_number() OVER (
           ORDER BY round(similarity, 9) DESC, n_common DESC, movie_a, movie_b))::INT AS rank,
       movie_a, movie_b, a.title AS title_a, b.title AS title_b, n_common, similarity
FROM pairs JOIN movies a ON a.movie_id = movie_a JOIN movies b ON b.movie_id = movie_b
WHERE movie_a < movie_b AND similarity IS NOT NULL QUALIFY rank <= 10"""

SIMILAR_MOVIES = f"""
WITH {_PAIRS}
SELECT movie_a AS movie_id,
       (row_number() OVER (
           PARTITION BY movie_a ORDER BY round(similarity, 9) DESC, n_common DESC, movie_b
       ))::INT AS rank,
       movie_b AS neighbor_id, n_common, similarity
FROM pairs WHERE similarity > 0 QUALIFY rank <= 10"""

MOVIE_SIMILARITY_GROUPS = f"""
WITH RECURSIVE {_PAIRS},
links AS MATERIALIZED (FROM pairs WHERE n_common >= 20 AND round(similarity, 9) >= 0.7),
reach(movie_id, other) AS (
    SELECT movie_a, movie_a FROM links
    UNION SELECT movie_id, movie_b FROM reach JOIN links ON movie_a = other)
SELECT movie_id, min(other) AS group_id, count(*) AS group_size,
       (SELECT count(*) FROM links WHERE movie_a = movie_id) AS n_links
FROM reach GROUP BY movie_id"""

SIMILARITY_REFRESH = f"""
WITH {_PAIRS}, {DELIVERED_RATINGS},
merged AS ({latest("(FROM ratings UNION ALL BY NAME FROM delivered)")}),
rebuilt AS ({correlations_sql("merged")})
SELECT movie_a, movie_b, coalesce(pairs.n_common, 0) AS n_before,
       coalesce(rebuilt.n_common, 0) AS n_after, pairs.similarity AS similarity_before,
       rebuilt.similarity AS similarity_after
FROM pairs FULL JOIN rebuilt USING (movie_a, movie_b)
WHERE movie_a < movie_b AND coalesce(pairs.similarity, rebuilt.similarity) IS NOT NULL"""
