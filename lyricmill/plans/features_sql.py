"""Independent DuckDB reference queries for the feature jobs."""

from lyricmill.plans.collection_sql import REFRESHED_CORPUS
from lyricmill.plans.lyrics_sql import SONGS, cleaned, sentiment_sql, structure_sql

_SENTIMENT_COLUMNS = "pos_sentiment, neut_sentiment, neg_sentiment, total_sentiment"


def _song_metrics_sql(songs_sql: str) -> str:
    return f"""
    WITH texts AS MATERIALIZED ({songs_sql})
    SELECT * FROM texts
    JOIN ({structure_sql("FROM texts")}) USING (doc_id)
    JOIN ({cleaned("FROM texts")}) USING (doc_id)
    JOIN ({sentiment_sql("FROM texts")}) USING (doc_id)
    WHERE long_enough
    """


GENRE_SONG_COUNTS = f"""
SELECT genre, group_no, report_name, songs,
       if(group_no IS NULL, NULL, sum(songs) OVER (PARTITION BY group_no))::BIGINT AS group_songs,
       min(songs) OVER () AS smallest_genre_songs
FROM (SELECT genre, count(*) AS songs FROM ({SONGS}) GROUP BY genre)
LEFT JOIN genre_groups USING (genre)
"""

ACCEPTED_SONG_TOTALS = f"""
WITH genres AS (
    SELECT *, least(qualifying, min(songs) OVER () + 1) AS accepted
    FROM (
        SELECT genre, count(*) AS songs, count(*) FILTER (long_enough) AS qualifying
        FROM ({SONGS}) JOIN ({cleaned(SONGS)}) USING (doc_id) GROUP BY genre
    )
)
SELECT false AS is_total, * FROM genres
UNION ALL
SELECT true, 'all', coalesce(sum(COLUMNS(* EXCLUDE (genre))), 0)::BIGINT FROM genres
"""

UNCAPPED_FEATURES = f"""
SELECT doc_id, genre, song, group_no, lyric_lines, cleaned_lyrics, line_cnt, verse_chorus_cnt,
       {_SENTIMENT_COLUMNS}
FROM ({_song_metrics_sql(SONGS)}) LEFT JOIN genre_groups USING (genre)
"""

# The feature table without its randomly assigned training flag.
CAPPED_FEATURES = f"""
SELECT * FROM ({UNCAPPED_FEATURES})
QUALIFY row_number() OVER (PARTITION BY genre ORDER BY doc_id)
        <= (SELECT min(songs) + 1 FROM ({GENRE_SONG_COUNTS}))
"""

_REFRESHED_SONGS = f"""
SELECT row_number() OVER () AS doc_id, genre, song, lyrics, action <> 'kept' AS recomputed
FROM ({REFRESHED_CORPUS}) WHERE ends_with(song, '.txt') AND genre <> 'all_artists'
"""

REFRESHED_FEATURES = f"""
SELECT genre, song, cleaned_lyrics, line_cnt, verse_chorus_cnt, {_SENTIMENT_COLUMNS}, recomputed
FROM ({_song_metrics_sql(_REFRESHED_SONGS)})
"""

EXPORTED_FEATURES = """
SELECT * REPLACE (
    nullif(genre, '') AS genre, nullif(song, '') AS song, nullif(lyric_lines, '') AS lyric_lines,
    nullif(cleaned_lyrics, '') AS cleaned_lyrics
)
FROM song_features
"""

_CSV_FIELD_PATTERN = '"(?:[^"]|"")*"|[^,"]*'

PARSED_CSV_LINES = rf"""
WITH records AS (
    SELECT line_id, regexp_full_match(line, '(?:(?:{_CSV_FIELD_PATTERN}),){{11}}(?:{_CSV_FIELD_PATTERN})') AS well_formed,
           [nullif(if(starts_with(raw, '"'), replace(raw[2:-2], '""', '"'), raw), '')
            FOR raw IN regexp_extract_all(line || ',', '({_CSV_FIELD_PATTERN}),', 1)] AS cells
    FROM feature_csv_lines
), judged AS (
    SELECT line_id, cells, CASE
        WHEN NOT well_formed THEN 'malformed'
        WHEN cells[1] = 'genre' AND cells[2] = 'song' THEN 'header'
        WHEN list_bool_or([
            NOT (regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                 AND coalesce(isfinite(try_cast(cell AS DOUBLE)), false))
            FOR cell IN [cells[3]] || cells[6:] IF cell IS NOT NULL]) THEN 'bad_number'
        WHEN list_bool_or([
            try_cast(try_cast(cell AS DOUBLE) AS INT) IS DISTINCT FROM try_cast(cell AS DOUBLE)
            FOR cell IN [cells[3], cells[6], cells[7], cells[12]]]) THEN 'bad_number'
        ELSE 'ok' END AS status
    FROM records
)
SELECT line_id, status, c[1] AS genre, c[2] AS song, c[3]::DOUBLE::INT AS group_no,
       c[4] AS lyric_lines, c[5] AS cleaned_lyrics, c[6]::DOUBLE::INT AS line_cnt,
       c[7]::DOUBLE::INT AS verse_chorus_cnt, c[8]::DOUBLE AS pos_sentiment,
       c[9]::DOUBLE AS neut_sentiment, c[10]::DOUBLE AS neg_sentiment,
       c[11]::DOUBLE AS total_sentiment, c[12]::DOUBLE::INT AS is_training
FROM (SELECT *, if(status = 'ok', cells, NULL) AS c FROM judged)
"""

RULE_VIOLATIONS = f"""
SELECT row_id, rule FROM (
    SELECT row_id, unnest([
        if(genre IS NULL OR song IS NULL OR lyric_lines IS NULL OR cleaned_lyrics IS NULL,
           'missing_text', NULL),
        if(features.group_no IS DISTINCT FROM listed.group_no, 'wrong_group', NULL),
        if(length(cleaned_lyrics) < 400, 'too_short', NULL),
        if(coalesce(line_cnt, -1) < 0 OR coalesce(verse_chorus_cnt, -1) < 0, 'bad_count', NULL),
        if(list_bool_or([figure IS NULL OR isnan(figure) FOR figure IN [{_SENTIMENT_COLUMNS}]])
           OR abs(total_sentiment) > 100
           OR least(pos_sentiment, neut_sentiment, neg_sentiment) < 0
           OR greatest(pos_sentiment, neut_sentiment, neg_sentiment) > 100
           OR greatest(pos_sentiment, neut_sentiment, neg_sentiment) > 0
              AND abs(pos_sentiment + neut_sentiment + neg_sentiment - 100) > 0.000001,
           'bad_sentiment', NULL),
        if(coalesce(is_training, -1) NOT IN (0, 1), 'bad_flag', NULL)
    ]) AS rule
    FROM song_features features LEFT JOIN genre_groups listed USING (genre)
)
WHERE rule IS NOT NULL
"""

GENRE_PROFILES = """
SELECT genre, count(*) AS songs, avg(line_cnt) AS mean_lines,
       avg(verse_chorus_cnt) AS mean_sections,
       avg(nullif(pos_sentiment, 'NaN')) AS mean_positive,
       avg(nullif(neut_sentiment, 'NaN')) AS mean_neutral,
       avg(nullif(neg_sentiment, 'NaN')) AS mean_negative,
       avg(nullif(total_sentiment, 'NaN')) AS mean_sentiment,
       stddev_pop(nullif(total_sentiment, 'NaN')) AS sentiment_spread
FROM song_features WHERE genre IS NOT NULL GROUP BY genre
"""
