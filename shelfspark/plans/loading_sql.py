"""DuckDB SQL for the queries in `loading`."""

from shelfspark.plans.shared_sql import DEDUPLICATED_BOOKS

_INTEGER_PATTERN = "-?[0-9]{1,18}"
_DECIMAL_PATTERN = _INTEGER_PATTERN + "([.][0-9]+)?"
_CSV_FIELD_PATTERN = '(?:"(?:[^"]|"")*"|[^",]*)'


def _build_split_lines_sql(kind: str) -> str:
    return (
        f"(SELECT *, string_split(line, ',') AS f FROM csv_lines WHERE kind = '{kind}')"
    )


def _build_quoted_csv_sql(kind: str) -> str:
    return f"""(
        SELECT file_id, line_no, [
            if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(line || ',', '({_CSV_FIELD_PATTERN}),', 1)
        ] AS f
        FROM csv_lines WHERE kind = '{kind}' AND regexp_full_match(line, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*')
    )"""


VALIDATED_RATING_LINES = f"""(
    SELECT file_id, line_no, line,
        try_cast(f[1] AS BIGINT) AS user_id,
        try_cast(f[2] AS BIGINT) AS book_id,
        try_cast(f[3] AS DOUBLE) AS rating,
        CASE WHEN line = '' THEN 'empty'
            WHEN len(f) <> 3 THEN 'field_count'
            WHEN NOT regexp_full_match(f[1], '{_INTEGER_PATTERN}') THEN 'user_id'
            WHEN NOT regexp_full_match(f[2], '{_INTEGER_PATTERN}') THEN 'book_id'
            WHEN NOT regexp_full_match(f[3], '{_DECIMAL_PATTERN}') THEN 'rating'
        END AS reason
    FROM {_build_split_lines_sql("ratings")}
)"""

LOAD_RATINGS_CSV = f"""
SELECT file_id, line_no, user_id, book_id, rating FROM {VALIDATED_RATING_LINES}
QUALIFY count(reason) OVER (PARTITION BY file_id) = 0
"""

RATINGS_BAD_LINES = f"""
SELECT file_id, line_no, reason, line FROM {VALIDATED_RATING_LINES} WHERE reason IS NOT NULL
"""

LOAD_RATINGS_WITH_HEADER = f"""
WITH lines AS {_build_split_lines_sql("ratings_with_header")},
headers AS (
    SELECT file_id, [if(strlen(name) = length(name), lower(name), name) FOR name IN f] AS names
    FROM lines WHERE line_no = 1
),
picked AS (
    SELECT file_id, line_no,
        f[list_position(names, 'user_id')] AS u,
        f[list_position(names, 'book_id')] AS b,
        f[list_position(names, 'rating')] AS r
    FROM lines JOIN headers USING (file_id)
    WHERE line_no > 1 AND len(f) = len(names)
        AND list_sort([name FOR name IN names IF name IN ('user_id', 'book_id', 'rating')])
            = ['book_id', 'rating', 'user_id']
)
SELECT file_id, line_no, try_cast(u AS BIGINT) AS user_id, try_cast(b AS BIGINT) AS book_id,
    try_cast(r AS DOUBLE) AS rating
FROM picked
WHERE regexp_full_match(u, '({_INTEGER_PATTERN})?') AND regexp_full_match(b, '({_INTEGER_PATTERN})?')
    AND regexp_full_match(r, '({_DECIMAL_PATTERN})?')
"""

INFER_RATING_FILE_SCHEMAS = f"""
WITH cells AS (
    SELECT file_id, line_no, len(f) AS width, unnest(f) AS field, unnest(range(len(f))) AS place
    FROM {_build_split_lines_sql("ratings_with_header")}
)
SELECT h.file_id, h.place::INT AS position, h.field AS column_name,
    CASE WHEN bool_and(regexp_full_match(nullif(c.field, ''), '{_INTEGER_PATTERN}')) THEN 'integer'
        WHEN bool_and(regexp_full_match(nullif(c.field, ''), '{_DECIMAL_PATTERN}')) THEN 'double'
        ELSE 'string'
    END AS inferred_type,
    count(*) FILTER (c.field <> '') AS n_values,
    count(*) FILTER (c.field = '') AS n_empty
FROM cells h LEFT JOIN cells c
    ON c.file_id = h.file_id AND c.place = h.place AND c.width = h.width AND c.line_no > 1
WHERE h.line_no = 1
GROUP BY h.file_id, h.place, h.field
"""

LOAD_BOOKS_CSV = f"""
SELECT file_id, line_no, try_cast(f[1] AS BIGINT) AS book_id, try_cast(f[2] AS BIGINT) AS ext_id,
    nullif(f[8], '') AS authors, nullif(f[10], '') AS original_title, nullif(f[11], '') AS title
FROM {_build_quoted_csv_sql("books")}
WHERE len(f) = 23 AND regexp_full_match(f[1], '{_INTEGER_PATTERN}')
    AND regexp_full_match(f[2], '({_INTEGER_PATTERN})?')
"""

LOAD_TAGS_CSV = f"""
SELECT file_id, line_no, try_cast(f[1] AS BIGINT) AS tag_id, nullif(f[2], '') AS tag_name
FROM {_build_quoted_csv_sql("tags")} WHERE len(f) = 2 AND regexp_full_match(f[1], '{_INTEGER_PATTERN}')
"""

LOAD_BOOK_TAGS_CSV = f"""
SELECT file_id, line_no, try_cast(f[1] AS BIGINT) AS ext_id, try_cast(f[2] AS BIGINT) AS tag_id,
    if(regexp_full_match(f[3], '{_INTEGER_PATTERN}'), try_cast(f[3] AS BIGINT), NULL) AS tag_count
FROM {_build_split_lines_sql("book_tags")}
WHERE regexp_full_match(f[1], '{_INTEGER_PATTERN}') AND regexp_full_match(f[2], '{_INTEGER_PATTERN}')
"""

UPSERT_BOOK_TITLES = f"""
WITH delivered AS (
    SELECT book_id, original_title AS title FROM ({LOAD_BOOKS_CSV})
    QUALIFY row_number() OVER (PARTITION BY book_id ORDER BY file_id DESC, line_no DESC) = 1
)
SELECT coalesce(s.book_id, d.book_id) AS book_id, if(d.book_id IS NULL, s.title, d.title) AS title,
    CASE WHEN s.book_id IS NULL THEN 'inserted'
        WHEN d.book_id IS NOT NULL AND d.title IS DISTINCT FROM s.title THEN 'updated'
        ELSE 'unchanged'
    END AS outcome
FROM {DEDUPLICATED_BOOKS} s FULL JOIN delivered d ON s.book_id = d.book_id
"""
