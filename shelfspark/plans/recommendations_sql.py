"""DuckDB SQL for the queries in `recommendations`."""

from shelfspark.plans.scoring_sql import PREDICT_REQUESTS
from shelfspark.plans.shared_sql import (
    ALL_SCORES,
    TOP_SCORED_BOOKS,
    DEDUPLICATED_BOOKS,
    PREDICTION,
    VALID_RATINGS,
    build_top_ten_sql,
)

_NONZERO_BOOK_VECTORS = """(
    SELECT *, sqrt(list_dot_product(features, features)) AS norm FROM book_vectors WHERE norm > 0
)"""

_COSINE_SIMILARITIES = f"""(
    SELECT q.book_id AS query_id, b.book_id,
        list_dot_product(q.features, b.features) / (q.norm * b.norm) AS similarity
    FROM {_NONZERO_BOOK_VECTORS} q, {_NONZERO_BOOK_VECTORS} b
)"""

_MOST_SIMILAR = build_top_ten_sql(
    _COSINE_SIMILARITIES, "query_id", "similarity DESC, book_id"
)

_TOP_UNREAD_BOOKS = build_top_ten_sql(
    f"{ALL_SCORES} ANTI JOIN {VALID_RATINGS} USING (user_id, book_id)",
    "user_id",
    "score DESC, book_id",
)

_TO_READ_PREDICTIONS = f"""(
    SELECT user_id, book_id, {PREDICTION} AS prediction
    FROM (SELECT user_id, book_id FROM to_read EXCEPT SELECT user_id, book_id FROM {VALID_RATINGS})
        JOIN user_vectors u USING (user_id) JOIN book_vectors b USING (book_id)
)"""

RECOMMEND_ALL_USERS = f"""
SELECT user_id, rank, book_id, title, score FROM {TOP_SCORED_BOOKS} LEFT JOIN {DEDUPLICATED_BOOKS} USING (book_id)
"""

RECOMMEND_UNREAD = f"""
SELECT user_id, rank, book_id, title, score FROM {_TOP_UNREAD_BOOKS} LEFT JOIN {DEDUPLICATED_BOOKS} USING (book_id)
"""

SIMILAR_BOOKS = f"""
SELECT query_id, rank, book_id, title, similarity
FROM {_MOST_SIMILAR} LEFT JOIN {DEDUPLICATED_BOOKS} USING (book_id)
"""

RECOMMENDATION_REPORT = f"""
SELECT request_id, section, rank, book_id, title, value FROM (
    SELECT request_id, 'title' AS section, 1 AS rank, book_id, NULL::DOUBLE AS value
    FROM score_requests
    UNION ALL
    SELECT request_id, 'rating_count', 1, NULL, count(rating)
    FROM score_requests LEFT JOIN {VALID_RATINGS} USING (user_id) GROUP BY request_id
    UNION ALL
    SELECT request_id, 'prediction', 1, book_id, prediction FROM ({PREDICT_REQUESTS})
    UNION ALL
    SELECT request_id, 'recommended', rank, best.book_id, score
    FROM score_requests JOIN {TOP_SCORED_BOOKS} best USING (user_id)
    UNION ALL
    SELECT request_id, 'similar', rank, near.book_id, similarity
    FROM score_requests JOIN {_MOST_SIMILAR} near ON query_id = score_requests.book_id
) LEFT JOIN {DEDUPLICATED_BOOKS} USING (book_id)
"""

RANK_TO_READ = f"""
SELECT user_id, book_id,
    row_number() OVER (PARTITION BY user_id ORDER BY prediction DESC, book_id)::INT AS rank,
    title, prediction
FROM {_TO_READ_PREDICTIONS} LEFT JOIN {DEDUPLICATED_BOOKS} USING (book_id)
"""

BECAUSE_YOU_LIKED = f"""
WITH favourites AS (
    SELECT user_id, first(book_id ORDER BY rating DESC, book_id) AS query_id
    FROM {VALID_RATINGS} SEMI JOIN {_NONZERO_BOOK_VECTORS} USING (book_id) GROUP BY user_id
),
candidates AS (
    SELECT * FROM favourites JOIN {_COSINE_SIMILARITIES} USING (query_id)
        ANTI JOIN {VALID_RATINGS} USING (user_id, book_id)
)
SELECT user_id, rank, query_id AS favourite_id, book_id, title, similarity
FROM {build_top_ten_sql("candidates", "user_id", "similarity DESC, book_id")}
    LEFT JOIN {DEDUPLICATED_BOOKS} USING (book_id)
"""

RANKING_QUALITY = f"""
WITH per_user AS (
    SELECT count(*) AS wishes, count(rank) AS hits, coalesce(sum(1 / log2(rank + 1)), 0) AS gain
    FROM {_TO_READ_PREDICTIONS} LEFT JOIN {_TOP_UNREAD_BOOKS} USING (user_id, book_id) GROUP BY user_id
)
SELECT count(*) AS n_users,
    coalesce(sum(hits), 0)::BIGINT AS n_hits,
    avg(least(hits, 1)) AS hit_rate,
    avg(hits / 10) AS precision_at_10,
    avg(hits / wishes) AS recall_at_10,
    avg(gain / list_sum([1 / log2(i + 2) FOR i IN range(least(wishes, 10))])) AS ndcg_at_10
FROM per_user
"""

RECOMMENDATION_EXPOSURE = f"""
SELECT book_id, count(rank) AS n_lists, count(*) FILTER (rank = 1) AS n_first,
    coalesce(max(n), 0) AS n_ratings
FROM book_vectors LEFT JOIN {TOP_SCORED_BOOKS} USING (book_id)
    LEFT JOIN (SELECT book_id, count(*) AS n FROM {VALID_RATINGS} GROUP BY book_id) USING (book_id)
GROUP BY book_id
"""
