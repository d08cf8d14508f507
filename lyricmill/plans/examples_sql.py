"""Independent DuckDB reference queries for the cleaning, balancing and splitting jobs."""

from lyricmill.plans.lyrics_sql import SONGS


def training_rows_sql(label_expr: str = "group_no") -> str:
    """Return SQL that selects the training rows, with their class aliased as `label`."""
    return f"""
    SELECT *, {label_expr} AS label FROM song_features
    WHERE is_training = 1 AND {label_expr} IS NOT NULL AND cleaned_lyrics IS NOT NULL
    """


_ELIGIBLE_ROWS = """
SELECT *, regexp_replace(cleaned_lyrics, '[0-9]', '', 'g') AS digitless FROM song_features
WHERE coalesce(genre, '') NOT IN ('indie', 'edm')
  AND regexp_full_match(cleaned_lyrics, '[[:ascii:]]*')
"""

CLEANED_ROWS = f"""
SELECT row_id, genre, song, group_no,
       left(digitless, min(length(digitless)) OVER ()) AS cleaned_lyrics
FROM ({_ELIGIBLE_ROWS})
"""


def _balanced_rows_sql(source_sql: str) -> str:
    return f"""
    WITH labelled AS (SELECT * FROM ({source_sql}) WHERE genre IS NOT NULL)
    SELECT *, row_number() OVER (PARTITION BY genre ORDER BY row_id) AS genre_rank FROM labelled
    QUALIFY genre_rank <= ALL (SELECT count(song) FROM labelled GROUP BY genre)
    """


BALANCED_GENRES = _balanced_rows_sql(
    "SELECT row_id, genre, song, group_no FROM song_features"
)

BALANCED_EXAMPLES = (
    f"SELECT * FROM ({_balanced_rows_sql(CLEANED_ROWS)}) WHERE group_no IS NOT NULL"
)

TRAINING_FUNNEL = f"""
SELECT given.genre, count(*) AS input_rows, count(kept.row_id) AS clean_rows,
       count(genre_rank) AS balanced_rows,
       coalesce(sum(length(given.cleaned_lyrics)) FILTER (kept.row_id IS NOT NULL), 0)::BIGINT
           AS chars_before,
       coalesce(sum(length(kept.cleaned_lyrics)), 0)::BIGINT AS chars_after
FROM song_features given
LEFT JOIN ({CLEANED_ROWS}) kept ON kept.row_id = given.row_id
LEFT JOIN ({_balanced_rows_sql(CLEANED_ROWS)}) balanced ON balanced.row_id = given.row_id
WHERE given.genre IS NOT NULL GROUP BY given.genre
"""

FLAGS_BY_POSITION = f"""
SELECT pos, doc_id, genre, song, row_id, is_training
FROM (SELECT *, row_number() OVER (ORDER BY doc_id) - 1 AS pos FROM ({SONGS}))
JOIN (
    SELECT row_id, is_training, row_number() OVER (ORDER BY row_id) - 1 AS pos
    FROM song_features WHERE is_training IS NOT NULL
) USING (pos)
"""

STRATIFIED_FOLDS = f"""
SELECT row_id, group_no,
       ((row_number() OVER (PARTITION BY group_no ORDER BY row_id) - 1) % 5)::INT AS fold
FROM ({training_rows_sql()})
"""

CLASS_WEIGHTS = f"""
SELECT *, sum(examples) OVER () / (count(*) OVER () * examples) AS weight
FROM (SELECT group_no, count(*) AS examples FROM ({training_rows_sql()}) GROUP BY group_no)
"""
