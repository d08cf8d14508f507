"""Independent DuckDB SQL reference implementations of the term and vocabulary jobs."""

from lyricmill.plans.examples_sql import training_rows_sql

TERM_COUNTS = r"""
WITH placed AS (
    SELECT row_id, generate_subscripts(found, 1) AS place, unnest(found) AS word
    FROM (
        SELECT row_id, regexp_extract_all(lower(cleaned_lyrics), '[\p{L}\p{N}_]{2,}') AS found
        FROM song_features
    )
)
SELECT row_id, term, words, count(*) AS occurrences
FROM (
    SELECT row_id, word AS term, 1 AS words FROM placed
    UNION ALL
    SELECT row_id, word || ' ' || lead(word) OVER (PARTITION BY row_id ORDER BY place), 2
    FROM placed
)
WHERE term IS NOT NULL GROUP BY ALL
"""

TRAINING_TERMS = f"""
SELECT term, count(*) AS doc_count, sum(occurrences)::BIGINT AS total,
       doc_count / (SELECT count(*) FROM ({training_rows_sql()})) AS doc_share
FROM ({TERM_COUNTS}) SEMI JOIN ({training_rows_sql()}) USING (row_id) GROUP BY term
"""

COMMON_TERMS = f"""
SELECT term, doc_share, (SELECT count(*) FROM ({training_rows_sql()})) AS training_rows
FROM ({TRAINING_TERMS}) WHERE doc_share > 0.5
"""

VOCABULARY = f"""
SELECT term, row_number() OVER (ORDER BY term) - 1 AS term_index, doc_count, total AS occurrences
FROM ({TRAINING_TERMS}) WHERE doc_share <= 0.5
"""

TERM_WEIGHTS = f"""
SELECT row_id, term,
       occurrences / sqrt(sum(occurrences * occurrences) OVER (PARTITION BY row_id)) AS weight
FROM ({TERM_COUNTS}) SEMI JOIN ({VOCABULARY}) USING (term)
"""

TERM_PRESENCE = f"""
SELECT row_id,
       coalesce(string_agg(term, '|' ORDER BY term) FILTER (doc_share <= 0.5), '') AS present_terms,
       (count(*) FILTER (doc_share <= 0.5))::INT AS present_count,
       (count(*) FILTER (doc_share > 0.5))::INT AS too_common_count,
       (count(term) FILTER (doc_share IS NULL))::INT AS unseen_count
FROM song_features
LEFT JOIN ({TERM_COUNTS}) USING (row_id)
LEFT JOIN ({TRAINING_TERMS}) USING (term)
GROUP BY row_id
"""
