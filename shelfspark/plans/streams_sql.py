"""DuckDB SQL for the results of the queries in `streams` after all input has been processed."""

from shelfspark.plans.loading_sql import VALIDATED_RATING_LINES
from shelfspark.plans.shared_sql import (
    TOP_SCORED_BOOKS,
    DEDUPLICATED_BOOKS,
    LATEST_EVENTS,
    PREDICTION,
)

_PREDICTED_EVENTS = f"""(
    SELECT event_id, user_id, book_id, rating, rated_at, {PREDICTION} AS prediction,
        pow(prediction - rating, 2) AS squared_error
    FROM (SELECT DISTINCT * FROM rating_feed)
        LEFT JOIN user_vectors u USING (user_id) LEFT JOIN book_vectors b USING (book_id)
    WHERE user_id IS NOT NULL AND book_id IS NOT NULL AND isfinite(rating)
)"""

STREAM_LOAD_RATINGS = f"""
SELECT file_id, line_no, user_id, book_id, rating FROM {VALIDATED_RATING_LINES} WHERE reason IS NULL
"""

STREAM_CURRENT_RATINGS = f"SELECT * FROM {LATEST_EVENTS} WHERE isfinite(rating)"

STREAM_BOOK_RATING_TOTALS = f"""
SELECT book_id, title, count(*) AS n_ratings, avg(rating) AS average_rating
FROM ({STREAM_CURRENT_RATINGS}) LEFT JOIN {DEDUPLICATED_BOOKS} USING (book_id) GROUP BY book_id, title
"""

STREAM_SCORE_FEED = f"""
SELECT * EXCLUDE (rated_at) FROM {_PREDICTED_EVENTS} WHERE prediction IS NOT NULL
"""

STREAM_HOURLY_MODEL_ERROR = f"""
SELECT rated_at::DATE AS rated_on, hour(rated_at)::INT AS rated_hour, count(*) AS n_events,
    count(prediction) AS n_scored, sqrt(avg(squared_error)) AS rmse
FROM {_PREDICTED_EVENTS} GROUP BY rated_on, rated_hour
"""

STREAM_RECOMMEND_REQUESTS = f"""
SELECT request_id, rank, user_id, book_id, title, score
FROM (SELECT request_id, user_id FROM score_requests) JOIN {TOP_SCORED_BOOKS} USING (user_id)
    LEFT JOIN {DEDUPLICATED_BOOKS} USING (book_id)
"""
