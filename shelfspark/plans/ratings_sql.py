"""DuckDB SQL for the queries in `ratings`."""

from shelfspark.plans.shared_sql import (
    DEDUPLICATED_BOOKS,
    LATEST_EVENTS,
    SPLIT_EXPR,
    VALID_RATINGS,
    build_top_ten_sql,
)

PREVIEW_RATINGS = (
    f"SELECT * FROM {VALID_RATINGS} ORDER BY user_id, book_id, rating LIMIT 10"
)

RATING_PAIRS = f"SELECT user_id, book_id FROM {VALID_RATINGS}"

USER_RATING_COUNTS = f"""
SELECT user_id, count(rating) AS n_ratings
FROM (SELECT user_id FROM ratings UNION SELECT user_id FROM score_requests)
    LEFT JOIN {VALID_RATINGS} USING (user_id)
WHERE user_id IS NOT NULL GROUP BY user_id
"""

REQUESTED_USER_RATINGS = f"""
SELECT * FROM {VALID_RATINGS} WHERE user_id IN (SELECT user_id FROM score_requests)
"""

USER_TOP_RATED = f"""
SELECT user_id, rank, book_id, title, rating
FROM {build_top_ten_sql(VALID_RATINGS, "user_id", "rating DESC, book_id")} LEFT JOIN {DEDUPLICATED_BOOKS} USING (book_id)
"""

REPEATED_RATING_PAIRS = f"""
SELECT user_id, book_id, count(*) AS n_rows, count(DISTINCT rating) AS n_values,
    min(rating) AS min_rating, max(rating) AS max_rating
FROM {VALID_RATINGS} GROUP BY user_id, book_id HAVING count(*) > 1
"""

RATING_MATRIX_PROFILE = f"""
WITH usable AS {VALID_RATINGS}
SELECT (SELECT count(*) FROM ratings) AS n_rows,
    count(*) AS n_usable,
    count(DISTINCT user_id) AS n_users,
    count(DISTINCT book_id) AS n_books,
    count(DISTINCT (user_id, book_id)) AS n_pairs,
    n_pairs / nullif(n_users::DOUBLE * n_books, 0) AS density,
    avg(rating) AS mean_rating,
    if(count(*) = 1, 0, var_samp(rating)) AS rating_variance,
    (SELECT max(n) FROM (SELECT count(*) AS n FROM usable GROUP BY user_id)) AS max_user_rows,
    (SELECT max(n) FROM (SELECT count(*) AS n FROM usable GROUP BY book_id)) AS max_book_rows
FROM usable
"""

RATINGS_SPLIT = f"SELECT *, {SPLIT_EXPR} AS split FROM {VALID_RATINGS}"

SPLIT_COUNTS = f"""
WITH labelled AS ({RATINGS_SPLIT}),
flagged AS (
    SELECT *, user_id NOT IN (SELECT user_id FROM labelled WHERE split = 'train')
        OR book_id NOT IN (SELECT book_id FROM labelled WHERE split = 'train') AS is_cold
    FROM labelled
)
SELECT name AS split, count(rating) AS n_rows, count(DISTINCT user_id) AS n_users,
    count(DISTINCT book_id) AS n_books, count(*) FILTER (is_cold) AS n_cold
FROM (VALUES ('all'), ('train'), ('test')) AS names(name)
    LEFT JOIN flagged ON name IN ('all', flagged.split)
GROUP BY name
"""

MERGE_FEED_INTO_RATINGS = f"""
SELECT *, NULL::BIGINT AS event_id FROM {VALID_RATINGS} ANTI JOIN rating_feed USING (user_id, book_id)
UNION ALL
SELECT * FROM {LATEST_EVENTS} WHERE isfinite(rating)
"""
