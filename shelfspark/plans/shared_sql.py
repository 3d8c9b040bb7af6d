"""Shared DuckDB SQL fragments. Each table fragment is a subquery.

The SQL modules are reference implementations written for clarity rather than scale. They document
each query and produce the expected results for the tests.
"""

VALID_RATINGS = """(
    SELECT * FROM ratings WHERE user_id IS NOT NULL AND book_id IS NOT NULL AND isfinite(rating)
)"""

SPLIT_EXPR = "if(md5('12345:' || user_id || ':' || book_id) < 'cccd', 'train', 'test')"

DEDUPLICATED_BOOKS = """(
    SELECT book_id, max(original_title) AS title, max(ext_id) AS ext_id, count(*) AS n_rows
    FROM books WHERE book_id IS NOT NULL GROUP BY book_id
)"""

DEDUPLICATED_TAGS = """(
    SELECT tag_id, max(tag_name) AS tag_name FROM tag_names
    WHERE tag_name IS NOT NULL GROUP BY tag_id
)"""

BOOKS_WITH_TAGS = f"""(
    SELECT book_id, title, coalesce(tags, []) AS tags
    FROM {DEDUPLICATED_BOOKS} LEFT JOIN (
        SELECT ext_id, list(tag_name ORDER BY tag_id) AS tags
        FROM book_tags JOIN {DEDUPLICATED_TAGS} USING (tag_id) GROUP BY ext_id
    ) USING (ext_id)
    WHERE title IS NOT NULL
)"""

LATEST_EVENTS = """(
    SELECT user_id, book_id, rating, event_id FROM rating_feed
    WHERE user_id IS NOT NULL AND book_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY user_id, book_id ORDER BY rated_at DESC, event_id DESC
    ) = 1
)"""

PREDICTION = "list_dot_product(u.features, b.features)"

ALL_SCORES = f"(SELECT user_id, book_id, {PREDICTION} AS score FROM user_vectors u, book_vectors b)"


def build_top_ten_sql(source: str, partition_by: str, order_by: str) -> str:
    """Return a subquery selecting the top ten rows per partition, with a `rank` column."""
    return f"""(
        SELECT *, row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by})::INT AS rank
        FROM {source} QUALIFY rank <= 10
    )"""


TOP_SCORED_BOOKS = build_top_ten_sql(ALL_SCORES, "user_id", "score DESC, book_id")
