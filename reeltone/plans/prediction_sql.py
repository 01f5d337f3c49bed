"""SQL equivalents of the queries in :mod:`reeltone.plans.prediction`."""

from reeltone.plans.inputs_sql import (
    CATALOG,
    DELIVERED_RATINGS,
    RATINGS,
    SPLIT,
    correlations_sql,
    latest,
    predictions_sql,
)

_PREDICTED = f"{SPLIT}, {predictions_sql('train', 'held_out')}"
_PCT_ERROR = "100 * abs(rating - prediction) / rating"
_N_COVERED = "count(*) FILTER (n_neighbors > 0) AS n_covered"
_RMSE = "sqrt(avg((rating - prediction) ** 2)) AS rmse"
_RMSE_COVERED = (
    "sqrt(avg((rating - prediction) ** 2) FILTER (n_neighbors > 0)) AS rmse_covered"
)
_MAE = "avg(abs(rating - prediction)) AS mae"
_WITH_ERROR = (
    f"SELECT *, if({_PCT_ERROR} < 1e-9, 0, {_PCT_ERROR}) AS pct_error FROM predicted"
)
_MOVIE_MEANS = "movie_means AS (SELECT movie_id, avg(rating) AS movie_mean FROM train GROUP BY ALL)"
_OVERALL_MEAN = "(SELECT avg(rating) FROM train)"


def _top_recommendations_sql(ratings_table: str) -> str:
    return f"""
links AS (
    SELECT * FROM ({correlations_sql(ratings_table)}) WHERE similarity > 0 AND n_common >= 5
    QUALIFY row_number() OVER (
        PARTITION BY movie_a ORDER BY round(similarity, 9) DESC, movie_b) <= 20),
candidates AS (
    SELECT user_id, movie_b AS movie_id, sum(similarity * rating) / sum(similarity) AS score,
           count(*) AS n_links
    FROM {ratings_table} JOIN links ON movie_a = movie_id GROUP BY user_id, movie_b),
lists AS (
    SELECT user_id,
           (row_number() OVER (
               PARTITION BY user_id ORDER BY round(score, 9) DESC, movie_id))::INT AS rank,
           movie_id, score, n_links
    FROM candidates ANTI JOIN {ratings_table} USING (user_id, movie_id) QUALIFY rank <= 10)"""


def _fold_predictions_sql(fold: int) -> str:
    return f"""(
    WITH rest AS (FROM folded WHERE fold <> {fold}), own AS (FROM folded WHERE fold = {fold}),
    {predictions_sql("rest", "own")}
    FROM predicted)"""


def _bias_iteration_sql(number: int) -> str:
    return f"""
movies_{number} AS MATERIALIZED (
    SELECT movie_id, sum(rating - {_OVERALL_MEAN} - user_bias) / (count(*) + 5) AS movie_bias
    FROM train JOIN users_{number - 1} USING (user_id) GROUP BY movie_id),
users_{number} AS MATERIALIZED (
    SELECT user_id, sum(rating - {_OVERALL_MEAN} - movie_bias) / (count(*) + 5) AS user_bias
    FROM train JOIN movies_{number} USING (movie_id) GROUP BY user_id)"""


def _format_fixed_point_sql(expr: str, decimals: int) -> str:
    scaled_expr = f"round_even(round(({expr}) * 1e9) / 1e{9 - decimals}, 0)"
    return f"printf('%.{decimals}f', {scaled_expr} / 1e{decimals})"


EVALUATE_RECOMMENDER = f"WITH {_PREDICTED} {_WITH_ERROR}"

EVALUATE_RECOMMENDER_IN_SAMPLE = f"""
WITH {SPLIT},
pairs AS ({correlations_sql("kept")}),
predicted AS (
    SELECT t.user_id, t.movie_id, t.rating, count(similarity) AS n_neighbors,
           coalesce(sum(similarity * h.rating) / sum(similarity), 0) AS prediction
    FROM held_out t
    LEFT JOIN kept h ON h.user_id = t.user_id AND h.movie_id < t.movie_id
    LEFT JOIN pairs ON movie_a = t.movie_id AND movie_b = h.movie_id AND similarity > 0
    GROUP BY ALL)
{_WITH_ERROR}"""

PREDICTION_REPORT = f"""
WITH {_PREDICTED}
SELECT user_id, movie_id,
       'Predicted rating for user ' || user_id || ' and movie ' || movie_id
       || ': ' || {_format_fixed_point_sql("prediction", 2)}
       || ' | real rating = ' || {_format_fixed_point_sql("rating", 1)}
       || ' | RMSE = ' || {_format_fixed_point_sql(_PCT_ERROR, 2)} AS line
FROM predicted"""

PREDICT_REQUESTS = f"""
WITH {RATINGS}, {predictions_sql("kept", "score_requests")}
SELECT DISTINCT request_id, user_id, movie_id, n_neighbors, prediction FROM predicted"""

EXPLAIN_PREDICTIONS = f"""
WITH {RATINGS}, {predictions_sql("kept", "score_requests")}
SELECT user_id, movie_id, neighbor_id, similarity, neighbor_rating,
       similarity / sum(similarity) OVER (PARTITION BY user_id, movie_id) AS weight
FROM neighbors"""

HOLDOUT_RMSE = f"""
WITH {_PREDICTED}
SELECT (SELECT count(*) FROM train) AS n_train, count(*) AS n_held_out, {_N_COVERED},
       {_RMSE}, {_MAE}, avg({_PCT_ERROR}) AS mean_pct_error, {_RMSE_COVERED}
FROM predicted"""

ERROR_BREAKDOWN = f"""
WITH {_PREDICTED},
lengths AS (SELECT user_id, (2 ** floor(log2(count(*))))::BIGINT AS size FROM train GROUP BY ALL),
segments AS (
    SELECT 'genre' AS facet, genre AS segment, predicted.*
    FROM predicted JOIN movie_genre USING (movie_id)
    UNION ALL
    SELECT 'history', coalesce(size, 0)::VARCHAR, predicted.*
    FROM predicted LEFT JOIN lengths USING (user_id))
SELECT facet, segment, count(*) AS n, {_N_COVERED}, {_RMSE}, avg({_PCT_ERROR}) AS mean_pct_error
FROM segments GROUP BY facet, segment"""

PREDICTION_CALIBRATION = f"""
WITH {_PREDICTED}
SELECT round(round(prediction, 9) * 2) / 2 AS predicted_stars, count(*) AS n,
       avg(n_neighbors) AS mean_neighbors, avg(prediction) AS mean_prediction,
       avg(rating) AS mean_rating, {_RMSE}
FROM predicted WHERE n_neighbors > 0 GROUP BY predicted_stars"""

BASELINE_COMPARISON = f"""
WITH {_PREDICTED}, {_MOVIE_MEANS},
user_means AS (SELECT user_id, avg(rating) AS user_mean FROM train GROUP BY ALL),
models AS (
    SELECT unnest(['neighbors', 'global_mean', 'movie_mean', 'user_mean',
                   'neighbors_or_movie_mean']) AS model),
guesses AS (
    SELECT model, rating,
           CASE WHEN {_OVERALL_MEAN} IS NULL THEN NULL
                WHEN model = 'neighbors' THEN prediction
                WHEN model = 'global_mean' THEN {_OVERALL_MEAN}
                WHEN model = 'user_mean' THEN coalesce(user_mean, {_OVERALL_MEAN})
                WHEN model = 'neighbors_or_movie_mean' AND n_neighbors > 0 THEN prediction
                ELSE coalesce(movie_mean, {_OVERALL_MEAN}) END AS prediction
    FROM predicted LEFT JOIN movie_means USING (movie_id) LEFT JOIN user_means USING (user_id),
         models)
SELECT model, count(rating) AS n, {_RMSE}, {_MAE}
FROM models LEFT JOIN guesses USING (model) GROUP BY model"""

MEAN_CENTERED_PREDICTIONS = f"""
WITH {_PREDICTED}, {_MOVIE_MEANS},
shifts AS (
    SELECT user_id, n.movie_id,
           sum(similarity * (neighbor_rating - movie_mean)) / sum(similarity) AS shift
    FROM neighbors n JOIN movie_means m ON m.movie_id = neighbor_id GROUP BY ALL),
based AS (
    SELECT *, coalesce(movie_mean, {_OVERALL_MEAN}) AS baseline
    FROM predicted LEFT JOIN movie_means USING (movie_id))
SELECT user_id, movie_id, rating, n_neighbors, baseline,
       if(shift IS NULL, baseline, greatest(0.5, least(5, baseline + shift))) AS prediction
FROM based LEFT JOIN shifts USING (user_id, movie_id)"""

NEIGHBORHOOD_SWEEP = f"""
WITH {_PREDICTED},
grid AS (FROM (VALUES (2), (5), (20)) a(min_common), (VALUES (5), (20), (0)) b(max_neighbors)),
chosen AS (
    SELECT * FROM neighbors JOIN grid ON n_common >= min_common
    QUALIFY max_neighbors = 0 OR max_neighbors >= row_number() OVER (
        PARTITION BY user_id, movie_id, min_common, max_neighbors
        ORDER BY round(similarity, 9) DESC, neighbor_id)),
swept AS (
    SELECT user_id, movie_id, rating, min_common, max_neighbors, count(similarity) AS n_neighbors,
           coalesce(sum(similarity * neighbor_rating) / sum(similarity), 0) AS prediction
    FROM (FROM held_out, grid) LEFT JOIN chosen USING (user_id, movie_id, min_common, max_neighbors)
    GROUP BY ALL)
SELECT min_common, max_neighbors, {_N_COVERED}, {_RMSE}, {_RMSE_COVERED}
FROM grid LEFT JOIN swept USING (min_common, max_neighbors) GROUP BY min_common, max_neighbors"""

CROSS_VALIDATE_RECOMMENDER = f"""
WITH {RATINGS},
folded AS MATERIALIZED (
    SELECT *, ((10 * ('0x' || md5('42:' || user_id || ':' || movie_id)[:8])::BIGINT) >> 32)::INT
           AS fold
    FROM kept)
SELECT fold, count(*) AS n, {_N_COVERED}, {_RMSE}, {_RMSE_COVERED}
FROM ({" UNION ALL ".join(map(_fold_predictions_sql, range(10)))}) GROUP BY fold"""

TEMPORAL_BACKTEST = f"""
WITH {RATINGS},
cutoff AS (
    SELECT rated_at FROM kept
    QUALIFY row_number() OVER (ORDER BY rated_at) = (9 * count(*) OVER () + 9) // 10),
past AS (FROM kept WHERE rated_at <= (FROM cutoff)),
future AS (FROM kept WHERE rated_at > (FROM cutoff)),
{predictions_sql("past", "future")}
SELECT strftime(make_timestamp(rated_at * 1000000), '%Y-%m') AS rated_month, count(*) AS n,
       count(*) FILTER (user_id NOT IN (SELECT user_id FROM past)) AS n_new_user,
       {_N_COVERED}, {_RMSE}, {_RMSE_COVERED}
FROM predicted GROUP BY rated_month"""

RECOMMEND_TOP_MOVIES = (
    f"WITH {RATINGS}, {_top_recommendations_sql('kept')} SELECT * FROM lists"
)

RECOMMENDATION_EXPOSURE = f"""
WITH {RATINGS}, {_top_recommendations_sql("kept")},
counted AS MATERIALIZED (
    SELECT movie_id, coalesce(r.n, 0) AS n_ratings, coalesce(l.n, 0) AS n_lists
    FROM modelled
    LEFT JOIN (SELECT movie_id, count(*) AS n FROM kept GROUP BY ALL) r USING (movie_id)
    LEFT JOIN (SELECT movie_id, count(*) AS n FROM lists GROUP BY ALL) l USING (movie_id))
SELECT *, avg((n_lists > 0)::INT) OVER () AS coverage,
       (SELECT sum(abs(a.n_lists - b.n_lists)) / 2 FROM counted a, counted b)
       / nullif(count(*) OVER () * sum(n_lists) OVER (), 0) AS gini
FROM counted"""

RECOMMENDATION_HIT_RATE = f"""
WITH {SPLIT}, {_top_recommendations_sql("train")},
liked AS (FROM held_out LEFT JOIN lists USING (user_id, movie_id) WHERE rating >= 4)
SELECT list_size, count(DISTINCT user_id) AS n_users, count(user_id) AS n_liked,
       count(*) FILTER (rank <= list_size) AS n_hits,
       count(DISTINCT user_id) FILTER (rank <= list_size) / nullif(n_users, 0) AS hit_rate
FROM (VALUES (1), (5), (10)) sizes(list_size) LEFT JOIN liked ON true GROUP BY list_size"""

RATING_BIAS_MODEL = f"""
WITH {SPLIT},
users_0 AS (SELECT DISTINCT user_id, 0 AS user_bias FROM train),
{",".join(map(_bias_iteration_sql, range(1, 11)))},
biased AS (
    SELECT held_out.*, coalesce(user_bias, 0) AS user_bias, coalesce(movie_bias, 0) AS movie_bias
    FROM held_out LEFT JOIN users_10 USING (user_id) LEFT JOIN movies_10 USING (movie_id))
SELECT *, CASE WHEN {_OVERALL_MEAN} IS NOT NULL
               THEN greatest(0.5, least(5, {_OVERALL_MEAN} + user_bias + movie_bias))
          END AS prediction
FROM biased"""

_SUPPLIED_HOLDOUT = f"""{CATALOG}, {DELIVERED_RATINGS},
stored AS (SELECT user_id, movie_id, rating, rated_at FROM ratings),
train AS MATERIALIZED ({latest("(FROM stored EXCEPT FROM delivered)")}),
held_out AS (
    SELECT *, (user_id, movie_id) IN (SELECT (user_id, movie_id) FROM train) AS leaks
    FROM (SELECT *, true AS was_stored FROM (FROM delivered INTERSECT FROM stored)
          UNION ALL SELECT *, false FROM (FROM delivered EXCEPT FROM stored))),
{predictions_sql("train", "held_out")}"""

EVALUATE_SUPPLIED_HOLDOUT = f"WITH {_SUPPLIED_HOLDOUT} {_WITH_ERROR}"

SUPPLIED_HOLDOUT_LEAKAGE = f"""
WITH {_SUPPLIED_HOLDOUT}
SELECT was_stored, leaks, count(*) AS n, {_N_COVERED}, {_RMSE}, {_RMSE_COVERED}
FROM predicted GROUP BY ALL"""
