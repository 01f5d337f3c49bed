"""SQL equivalents of the queries in :mod:`reeltone.plans.streams`."""

from reeltone.plans.inputs_sql import DELIVERED_RATINGS, RATINGS, predictions_sql

STREAM_MOVIE_MEANS = f"""
WITH {RATINGS}
SELECT movie_id, count(*) AS n_ratings, avg(rating) AS mean_rating, max(rated_at) AS last_rated_at
FROM kept JOIN modelled USING (movie_id) GROUP BY movie_id"""

STREAM_PREDICTIONS = f"""
WITH {RATINGS}, {predictions_sql("kept", "score_requests")}
SELECT DISTINCT request_id, user_id, movie_id, requested_at, n_neighbors, prediction
FROM predicted WHERE user_id IS NOT NULL AND movie_id IS NOT NULL"""

STREAM_ERROR_MONITOR = f"""
WITH {RATINGS}, {DELIVERED_RATINGS},
arrived AS (SELECT DISTINCT * FROM delivered),
{predictions_sql("kept", "arrived")}
SELECT floor(rated_at / 86400)::BIGINT AS day_no, count(*) AS n,
       count(*) FILTER (n_neighbors > 0) AS n_covered,
       sqrt(avg((rating - prediction) ** 2)) AS rmse
FROM predicted GROUP BY day_no"""
