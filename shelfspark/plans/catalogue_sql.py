"""DuckDB SQL for the queries in `catalogue`."""

from shelfspark.plans.shared_sql import (
    DEDUPLICATED_BOOKS,
    DEDUPLICATED_TAGS,
    BOOKS_WITH_TAGS,
    VALID_RATINGS,
)

IDENTIFIED_BOOKS = """
SELECT book_id, ext_id, original_title AS title FROM books WHERE book_id IS NOT NULL
"""

TITLED_BOOKS = f"SELECT * FROM ({IDENTIFIED_BOOKS}) WHERE title IS NOT NULL"

BOOK_TITLES = f"SELECT book_id, title FROM {DEDUPLICATED_BOOKS}"

REQUESTED_TITLES = (
    f"{BOOK_TITLES} WHERE book_id IN (SELECT book_id FROM score_requests)"
)

BOOK_TAG_NAMES = f"""
SELECT ext_id, tag_id, tag_name FROM book_tags LEFT JOIN {DEDUPLICATED_TAGS} USING (tag_id)
"""

BOOK_TAG_LISTS = """
SELECT ext_id, list(tag_id ORDER BY tag_id) AS tag_ids, count(*) AS n_tags
FROM book_tags WHERE ext_id IS NOT NULL AND tag_id IS NOT NULL GROUP BY ext_id
"""

TAGGED_BOOKS = f"SELECT * FROM {BOOKS_WITH_TAGS}"

TAGGED_BOOK_VECTORS = (
    f"SELECT * FROM {BOOKS_WITH_TAGS} JOIN book_vectors USING (book_id)"
)

REQUESTED_BOOK_VECTORS = f"""
SELECT book_id, title, features, sqrt(list_dot_product(features, features)) AS norm,
    if(norm > 0, 1::DOUBLE, NULL) AS self_similarity
FROM book_vectors LEFT JOIN {DEDUPLICATED_BOOKS} USING (book_id)
WHERE book_id IN (SELECT book_id FROM score_requests)
"""

RATINGS_WITH_TITLES = f"""
SELECT user_id, book_id, rating, title FROM ratings LEFT JOIN {DEDUPLICATED_BOOKS} USING (book_id)
"""

BROKEN_REFERENCES = f"""
SELECT problem, id, count(*) AS n_rows FROM (
    SELECT 'rated_book_unknown' AS problem, book_id AS id
    FROM ratings ANTI JOIN books USING (book_id)
    UNION ALL
    SELECT 'tagged_book_unknown', ext_id FROM book_tags ANTI JOIN books USING (ext_id)
    UNION ALL
    SELECT 'tag_without_name', tag_id FROM book_tags ANTI JOIN {DEDUPLICATED_TAGS} USING (tag_id)
    UNION ALL
    SELECT 'book_without_tags', book_id FROM books
    WHERE book_id IN (SELECT book_id FROM {DEDUPLICATED_BOOKS} ANTI JOIN book_tags USING (ext_id))
    UNION ALL
    SELECT 'repeated_book_id', book_id FROM books QUALIFY count(*) OVER (PARTITION BY book_id) > 1
    UNION ALL
    SELECT 'repeated_tag_id', tag_id FROM tag_names QUALIFY count(*) OVER (PARTITION BY tag_id) > 1
)
WHERE id IS NOT NULL GROUP BY problem, id
"""

BOOK_RATING_SUMMARY = f"""
SELECT book_id, title,
    count(*) FILTER (rating = 1) AS ratings_1,
    count(*) FILTER (rating = 2) AS ratings_2,
    count(*) FILTER (rating = 3) AS ratings_3,
    count(*) FILTER (rating = 4) AS ratings_4,
    count(*) FILTER (rating = 5) AS ratings_5,
    count(rating) AS ratings_count,
    avg(rating) AS average_rating
FROM {DEDUPLICATED_BOOKS} LEFT JOIN (SELECT * FROM {VALID_RATINGS} WHERE rating IN (1, 2, 3, 4, 5)) USING (book_id)
GROUP BY book_id, title
"""

# The exact counts that `tag_reach_approx` estimates.
EXACT_TAG_REACH = f"""
SELECT tag_id, tag_name, count(DISTINCT book_id) AS n_books, count(DISTINCT user_id) AS n_readers
FROM {VALID_RATINGS} JOIN {DEDUPLICATED_BOOKS} USING (book_id) JOIN book_tags USING (ext_id)
    LEFT JOIN {DEDUPLICATED_TAGS} USING (tag_id)
WHERE tag_id IS NOT NULL GROUP BY tag_id, tag_name
"""
