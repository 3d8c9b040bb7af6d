"""DuckDB SQL for the queries in `scoring`."""

from shelfspark.plans.shared_sql import DEDUPLICATED_BOOKS, PREDICTION

_FACTOR_VALUES = """(
    SELECT side, id, unnest(range(len(features)))::INT AS dim, unnest(features) AS value
    FROM (
        SELECT 'user' AS side, user_id AS id, features FROM user_vectors
        UNION ALL
        SELECT 'book', book_id, features FROM book_vectors
    )
)"""

PREDICT_REQUESTS = f"""
SELECT request_id, user_id, book_id, {PREDICTION} AS prediction
FROM score_requests JOIN user_vectors u USING (user_id) JOIN book_vectors b USING (book_id)
"""

RATINGS_WITH_PREDICTIONS = f"""
SELECT user_id, book_id, rating, {PREDICTION} AS prediction
FROM ratings JOIN user_vectors u USING (user_id) JOIN book_vectors b USING (book_id)
WHERE isfinite(rating)
"""

SCORE_RATINGS = f"""
SELECT *, pow(prediction - rating, 2) AS squared_error FROM ({RATINGS_WITH_PREDICTIONS})
"""

MODEL_ERROR = f"""
SELECT count(*) AS n_scored, (SELECT count(*) FROM ratings) - count(*) AS n_dropped,
    avg(squared_error) AS mse, sqrt(avg(squared_error)) AS rmse
FROM ({SCORE_RATINGS})
"""

MODEL_ERROR_BY_BOOK = f"""
SELECT book_id, title, count(*) AS n_scored, avg(rating) AS mean_rating,
    avg(prediction) AS mean_prediction, sqrt(avg(squared_error)) AS rmse
FROM ({SCORE_RATINGS}) LEFT JOIN {DEDUPLICATED_BOOKS} USING (book_id) GROUP BY book_id, title
"""

# Sorted absolute errors per star rating; `error_quantiles_approx` returns values from these.
ERRORS_BY_STARS = f"""
SELECT rating::INT AS stars, list_sort(list(abs(rating - prediction))) AS errors
FROM ({SCORE_RATINGS}) WHERE rating IN (1, 2, 3, 4, 5) GROUP BY rating
"""

FACTOR_STATS = f"""
SELECT side, dim, count(*) AS n_vectors, avg(value) AS mean,
    coalesce(var_samp(value), 0) AS variance
FROM {_FACTOR_VALUES} GROUP BY side, dim
"""

FACTOR_OUTLIERS = f"""
WITH deviations AS (
    SELECT side, id, dim, abs(value - mean) / sqrt(variance) AS z
    FROM {_FACTOR_VALUES} JOIN ({FACTOR_STATS}) USING (side, dim) WHERE variance > 0
)
SELECT side, id, count(*)::INT AS n_dims, first(dim ORDER BY z DESC, dim) AS dim, max(z) AS max_z
FROM deviations WHERE z > 4 GROUP BY side, id
"""
