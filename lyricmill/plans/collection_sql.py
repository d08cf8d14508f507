"""Reference implementation of the collection jobs in DuckDB SQL."""

from lyricmill.plans.rosters_sql import ROSTER_ARTISTS, artist_key_sql

CURRENT_SONGS = f"""
SELECT *, {artist_key_sql("artist")} AS artist_key,
       CASE WHEN title IS NULL OR lyrics IS NULL THEN 'non_song'
            WHEN contains(lower(title), 'freestyle') THEN 'freestyle'
            WHEN contains(lower(title), '(remix)') THEN 'remix'
            WHEN contains(lower(title), '(live)') THEN 'live'
            ELSE 'kept' END AS verdict
FROM song_catalog
QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY fetched_at DESC) = 1
"""

TITLE_VERDICTS = f"SELECT song_id, title, verdict FROM ({CURRENT_SONGS})"


def _ranked_songs_sql(predicate: str = "true") -> str:
    return f"""
    SELECT *, (row_number() OVER (
        PARTITION BY artist_key ORDER BY popularity DESC NULLS LAST, song_id))::INT AS song_rank
    FROM ({CURRENT_SONGS}) WHERE verdict = 'kept' AND artist_key <> '' AND {predicate}
    QUALIFY song_rank <= 30
    """


RANKED_SONGS = _ranked_songs_sql()

TOP_SONGS = (
    f"SELECT artist_key, song_rank, song_id, title, popularity FROM ({RANKED_SONGS})"
)

MATCHED_SONGS = f"""
SELECT genre, song_id, artist_key, title, popularity
FROM ({CURRENT_SONGS}) JOIN ({ROSTER_ARTISTS}) USING (artist_key)
"""

UNMATCHED_ARTISTS = f"""
SELECT genre, artist_key, mentions
FROM ({ROSTER_ARTISTS}) ANTI JOIN ({CURRENT_SONGS}) USING (artist_key)
"""

# DuckDB computes edit distance on bytes, so first re-encode each pair with one byte per code point.
ARTIST_SUGGESTIONS = f"""
WITH pairs AS (
    SELECT artist_key, suggestion, songs,
           list_distinct(string_split(artist_key || suggestion, '')) AS alphabet
    FROM (SELECT DISTINCT artist_key FROM ({UNMATCHED_ARTISTS}))
    JOIN (
        SELECT artist_key AS suggestion, count(*) AS songs
        FROM ({CURRENT_SONGS}) WHERE artist_key <> '' GROUP BY ALL
    ) ON abs(length(artist_key) - length(suggestion)) <= 2
), respelled AS (
    SELECT *, array_to_string(alphabet, '') AS wide,
           array_to_string([chr(n::INT) FOR n IN range(1, len(alphabet) + 1)], '') AS narrow
    FROM pairs
)
SELECT artist_key, suggestion,
       levenshtein(translate(artist_key, wide, narrow), translate(suggestion, wide, narrow))::INT
           AS distance,
       songs
FROM respelled WHERE distance <= 2
QUALIFY row_number() OVER (PARTITION BY artist_key ORDER BY distance, songs DESC, suggestion) = 1
"""


def selected_songs_sql(artists: str = ROSTER_ARTISTS, songs: str = RANKED_SONGS) -> str:
    """Return SQL for roster artists' songs, each with the song retained for its genre and title."""
    return f"""
    SELECT *, first(song_id) OVER saves AS winner_song_id,
           first(artist_key) OVER saves AS winner_key
    FROM ({songs}) JOIN ({artists}) USING (artist_key)
    WINDOW saves AS (PARTITION BY genre, title ORDER BY last_pos DESC, song_rank DESC)
    """


COLLECTED_CORPUS = f"""
SELECT genre, title || '.txt' AS song, song_id, artist, lyrics
FROM ({selected_songs_sql()}) WHERE song_id = winner_song_id
"""

_FILTERED_RANKED_SONGS = _ranked_songs_sql(
    "NOT regexp_matches(lower(title), 'skit|tracklist|interview')"
)

RESCREENED_CORPUS = f"""
WITH fresh AS (
    SELECT genre, title || '.txt' AS song, song_id, artist, lyrics
    FROM ({selected_songs_sql(songs=_FILTERED_RANKED_SONGS)}) WHERE song_id = winner_song_id
)
SELECT genre, song, old_song_id, song_id, artist, lyrics,
       CASE WHEN song_id = old_song_id THEN 'kept' WHEN song_id <> old_song_id THEN 'replaced'
            WHEN song_id IS NULL THEN 'removed' ELSE 'added' END AS action
FROM (SELECT genre, song, song_id AS old_song_id FROM ({COLLECTED_CORPUS}))
FULL JOIN fresh USING (genre, song)
"""

OVERWRITTEN_SONGS = f"""
SELECT genre, song_id, title, winner_song_id, artist_key = winner_key AS same_artist
FROM ({selected_songs_sql()}) WHERE song_id <> winner_song_id
"""

COLLECTION_FUNNEL = f"""
SELECT genre, count(DISTINCT artist_key) AS artists,
       count(DISTINCT artist_key) FILTER (song_id IS NOT NULL) AS matched_artists,
       count(song_id) AS matched_songs, count(*) FILTER (verdict = 'kept') AS eligible_songs,
       count(song_rank) AS taken_songs,
       count(DISTINCT title) FILTER (song_rank IS NOT NULL) AS stored_songs
FROM ({ROSTER_ARTISTS})
LEFT JOIN ({CURRENT_SONGS}) USING (artist_key)
LEFT JOIN (SELECT song_id, song_rank FROM ({RANKED_SONGS})) USING (song_id)
GROUP BY genre
"""

_LOOKUP_SONGS = """
SELECT * EXCLUDE (found, pieces), found.lyrics AS lyrics,
       CASE WHEN len(pieces) > 2 THEN nullif(pieces[2], '') END AS title
FROM (
    SELECT *, string_split(split_part(found.heading, chr(10), 1), '"') AS pieces
    FROM (
        SELECT lookup_id, genre, artist, finished_at,
               generate_subscripts(songs, 1)::INT AS song_rank, unnest(songs) AS found
        FROM (SELECT DISTINCT * FROM artist_lookups)
    )
)
"""

LOOKUP_SONG_STATUSES = f"""
SELECT lookup_id, song_rank, genre, artist, title,
       CASE WHEN title IS NULL THEN 'no_title' WHEN lyrics IS NULL THEN 'no_lyrics' ELSE 'ok' END
           AS status
FROM ({_LOOKUP_SONGS})
"""

SAVED_SONGS = f"""
SELECT genre, title || '.txt' AS song, lookup_id, artist, lyrics,
       count(*) OVER (PARTITION BY genre, title) AS saves
FROM ({_LOOKUP_SONGS}) WHERE title IS NOT NULL AND lyrics IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY genre, title ORDER BY finished_at DESC, lookup_id DESC, song_rank DESC) = 1
"""

PENDING_LOOKUPS = f"""
SELECT genre, artist_key, count(DISTINCT lookup_id) AS failures,
       first(lookup_id ORDER BY finished_at DESC, lookup_id DESC) AS last_lookup_id
FROM ({ROSTER_ARTISTS})
LEFT JOIN (SELECT *, {artist_key_sql("artist")} AS artist_key FROM artist_lookups) USING (genre, artist_key)
GROUP BY genre, artist_key HAVING count(songs) = 0
"""

STORED_FILES = """
SELECT * FROM lyric_files
QUALIFY row_number() OVER (PARTITION BY genre, song ORDER BY saved_at DESC, doc_id DESC) = 1
"""

REFRESHED_CORPUS = f"""
SELECT genre, song, doc_id, coalesce(incoming.lyrics, kept.lyrics) AS lyrics,
       CASE WHEN doc_id IS NULL THEN 'inserted' WHEN saves IS NULL THEN 'kept' ELSE 'replaced' END
           AS action
FROM ({STORED_FILES}) kept FULL JOIN ({SAVED_SONGS}) incoming USING (genre, song)
"""

EXPORTED_FILE_COUNTS = rf"""
SELECT genre, count(*) FILTER (written) AS files,
       coalesce(sum(strlen(lyrics)) FILTER (written), 0)::BIGINT AS bytes,
       count(*) FILTER (NOT written) AS skipped
FROM (
    SELECT *, writable AND 1 = row_number() OVER (
        PARTITION BY genre, song, writable ORDER BY saved_at DESC, doc_id DESC) AS written
    FROM (
        SELECT *, lyrics IS NOT NULL AND NOT regexp_matches(genre, '[/:]|^\.?\.?$')
                  AND NOT regexp_matches(song, '[/:]|^\.?\.?$') AS writable
        FROM lyric_files
    )
)
GROUP BY genre
"""
