"""DuckDB SQL for the queries in `clusters`."""

from shelfspark.plans.shared_sql import (
    DEDUPLICATED_BOOKS,
    DEDUPLICATED_TAGS,
    BOOKS_WITH_TAGS,
    VALID_RATINGS,
    build_top_ten_sql,
)

ASSIGN_BOOK_CLUSTERS = """
SELECT book_id, cluster_id,
    list_sum([pow(pair[1] - pair[2], 2) FOR pair IN list_zip(features, centroid)]) AS sq_dist
FROM book_vectors, cluster_centres
QUALIFY row_number() OVER (PARTITION BY book_id ORDER BY sq_dist, cluster_id) = 1
"""

_ASSIGNMENTS_CTE = f"WITH assigned AS ({ASSIGN_BOOK_CLUSTERS})"

REQUESTED_BOOK_CLUSTERS = f"""
{_ASSIGNMENTS_CTE} SELECT * FROM assigned SEMI JOIN score_requests USING (book_id)
"""

CLUSTER_COST = f"""
{_ASSIGNMENTS_CTE}
SELECT cluster_id, count(book_id) AS n_books, coalesce(sum(sq_dist), 0) AS cost,
    (SELECT coalesce(sum(sq_dist), 0) FROM assigned) AS wssse
FROM cluster_centres LEFT JOIN assigned USING (cluster_id) GROUP BY cluster_id
"""

CLUSTER_MEMBERS = f"""
{_ASSIGNMENTS_CTE}
SELECT book_id, cluster_id,
    row_number() OVER (PARTITION BY cluster_id ORDER BY sq_dist, book_id) AS rank,
    count(*) OVER (PARTITION BY cluster_id) AS n_members, title, sq_dist
FROM assigned JOIN {DEDUPLICATED_BOOKS} USING (book_id) WHERE title IS NOT NULL
"""

CLUSTER_REPORT = f"""
{_ASSIGNMENTS_CTE},
homes AS (
    SELECT request_id, title AS query_title, cluster_id
    FROM score_requests JOIN assigned USING (book_id) LEFT JOIN {DEDUPLICATED_BOOKS} USING (book_id)
),
members AS (SELECT * FROM assigned JOIN {BOOKS_WITH_TAGS} USING (book_id))
SELECT request_id, rank, query_title, cluster_id, book_id, title, tags, sq_dist
FROM homes JOIN {build_top_ten_sql("members", "cluster_id", "sq_dist, book_id")} USING (cluster_id)
"""

CLUSTER_PICKS_FOR_USERS = f"""
{_ASSIGNMENTS_CTE},
favourites AS (
    SELECT user_id, book_id AS favourite_id, cluster_id FROM {VALID_RATINGS} JOIN assigned USING (book_id)
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, book_id) = 1
),
candidates AS (
    SELECT * FROM favourites JOIN assigned USING (cluster_id) JOIN {DEDUPLICATED_BOOKS} USING (book_id)
        ANTI JOIN {VALID_RATINGS} USING (user_id, book_id)
    WHERE title IS NOT NULL
)
SELECT user_id, rank, favourite_id, cluster_id, book_id, title, sq_dist
FROM {build_top_ten_sql("candidates", "user_id", "sq_dist, book_id")}
"""

CLUSTER_TAG_PROFILE = f"""
{_ASSIGNMENTS_CTE},
carried AS (
    SELECT DISTINCT cluster_id, book_id, tag_id, tag_name
    FROM assigned JOIN {DEDUPLICATED_BOOKS} USING (book_id) JOIN book_tags USING (ext_id)
        JOIN {DEDUPLICATED_TAGS} USING (tag_id)
),
counted AS (SELECT cluster_id, tag_id, tag_name, count(*) AS n_books FROM carried GROUP BY ALL)
SELECT cluster_id, rank, tag_id, tag_name, n_books, n_books / in_cluster AS share,
    n_books / in_cluster / (with_tag / (SELECT count(*) FROM assigned)) AS lift
FROM {build_top_ten_sql("counted", "cluster_id", "n_books DESC, tag_id")}
    JOIN (SELECT cluster_id, count(*) AS in_cluster FROM assigned GROUP BY ALL) USING (cluster_id)
    JOIN (SELECT tag_id, count(*) AS with_tag FROM carried GROUP BY ALL) USING (tag_id)
"""

CLUSTER_SILHOUETTE = f"""
{_ASSIGNMENTS_CTE},
points AS (SELECT * FROM assigned JOIN book_vectors USING (book_id)),
gaps AS (
    SELECT p.book_id, p.cluster_id, q.cluster_id AS other,
        avg(pow(list_distance(p.features, q.features), 2)) AS gap
    FROM points p LEFT JOIN points q ON p.book_id <> q.book_id GROUP BY ALL
),
sides AS (
    SELECT cluster_id, min(gap) FILTER (other = cluster_id) AS a,
        min(gap) FILTER (other <> cluster_id) AS b
    FROM gaps GROUP BY book_id, cluster_id
)
SELECT cluster_id, count(*) AS n_books,
    avg(coalesce((b - a) / nullif(greatest(a, b), 0), 0)) AS silhouette
FROM sides GROUP BY cluster_id
"""
