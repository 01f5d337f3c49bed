"""SQL equivalents of the queries in :mod:`reeltone.plans.ratings`."""

from reeltone.plans.inputs_sql import CATALOG, IS_VALID_RATING, RATINGS, SPLIT

RATINGS_AUDIT = f"""
WITH good AS (SELECT DISTINCT * FROM ratings WHERE {IS_VALID_RATING}),
newest AS (FROM good QUALIFY rated_at = max(rated_at) OVER (PARTITION BY user_id, movie_id))
SELECT 'rows' AS check_name, count(*) AS n FROM ratings
UNION ALL SELECT 'null_rating', count(*) FROM ratings WHERE rating IS NULL
UNION ALL SELECT 'off_scale', count(*) FROM ratings WHERE NOT {IS_VALID_RATING}
UNION ALL SELECT 'repeated_rows', (SELECT count(*) FROM ratings) - count(*)
    FROM (SELECT DISTINCT * FROM ratings)
UNION ALL SELECT 'rerated_pairs', count(*)
    FROM (SELECT 1 FROM good GROUP BY user_id, movie_id HAVING count(*) > 1)
UNION ALL SELECT 'conflicting_pairs', count(*)
    FROM (SELECT 1 FROM newest GROUP BY user_id, movie_id HAVING count(*) > 1)
UNION ALL SELECT 'unlisted_movie_rows', count(*) FROM ratings ANTI JOIN movies USING (movie_id)
UNION ALL SELECT 'unrated_movies', count(*) FROM movies ANTI JOIN good USING (movie_id)
UNION ALL SELECT 'users_under_20', count(*) FROM (
    SELECT 1 FROM ratings GROUP BY user_id
    HAVING count(DISTINCT movie_id) FILTER ({IS_VALID_RATING}) < 20)"""

MOVIE_GENRES = f"WITH {CATALOG} SELECT * FROM movie_genre"

RATINGS_WITH_CATALOG = f"""
WITH {RATINGS}
SELECT user_id, movie_id, genre, title, rating, rated_at
FROM kept JOIN movie_genre USING (movie_id)"""

MOVIE_MEAN_RATINGS = f"""
WITH {RATINGS}
SELECT movie_id, title, count(*) AS n_ratings, avg(rating) AS mean_rating
FROM kept JOIN modelled USING (movie_id) GROUP BY ALL"""

CENTERED_RATINGS = f"""
WITH {RATINGS}
SELECT user_id, movie_id, rating, avg(rating) OVER (PARTITION BY movie_id) AS mean_rating,
       rating - mean_rating AS centered
FROM kept JOIN modelled USING (movie_id)"""

GENRE_RATING_PROFILE = f"""
WITH {RATINGS}
SELECT genre, count(DISTINCT movie_id) AS n_movies, count(rating) AS n_ratings,
       count(DISTINCT user_id) AS n_users, avg(rating) AS mean_rating,
       stddev_pop(rating) AS stddev_rating
FROM movie_genre LEFT JOIN kept USING (movie_id) GROUP BY genre"""

HOLDOUT_SPLIT = f"WITH {SPLIT} SELECT * FROM marked"

SPLIT_COUNTS = f"""
WITH {SPLIT}
SELECT is_holdout, count(*) AS n_ratings, avg(rating) AS mean_rating FROM marked GROUP BY ALL"""

USER_HISTORIES = f"""
WITH {RATINGS}
SELECT user_id, count(movie_id) AS n_movies,
       coalesce(list(movie_id ORDER BY movie_id) FILTER (movie_id IS NOT NULL), []) AS movie_ids,
       coalesce(list(rating ORDER BY movie_id) FILTER (movie_id IS NOT NULL), []) AS ratings
FROM (SELECT DISTINCT user_id FROM score_requests WHERE user_id IS NOT NULL)
LEFT JOIN kept USING (user_id) GROUP BY user_id"""

DENSE_RATINGS_CORE = f"""
WITH RECURSIVE {RATINGS},
peeled AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS user_ratings,
           count(*) OVER (PARTITION BY movie_id) AS movie_ratings, false AS is_final
    FROM kept SEMI JOIN modelled USING (movie_id)
    UNION ALL
    SELECT user_id, movie_id, rating, rated_at, count(*) OVER (PARTITION BY user_id),
           count(*) OVER (PARTITION BY movie_id), all_stay
    FROM (SELECT *, user_ratings >= 20 AND movie_ratings >= 5 AS stays,
                 bool_and(stays) OVER () AS all_stay
          FROM peeled WHERE NOT is_final)
    WHERE stays)
SELECT * EXCLUDE (is_final) FROM peeled WHERE is_final"""
