"""Independent DuckDB SQL reference implementations of the roster jobs."""

# Unicode whitespace, for use inside a regex character class.
WHITESPACE_CHARS = r"\t-\r\x85\p{Z}"


def normalized_name_sql(name: str) -> str:
    """Return a SQL expression that normalizes an artist name for rosters."""
    return f"""regexp_replace(lower({name}), '["''.-]', '', 'g')"""


def artist_key_sql(name: str) -> str:
    """Return a SQL expression that derives the artist key from a name."""
    return f"regexp_replace({normalized_name_sql(name)}, '^[{WHITESPACE_CHARS}]+|[{WHITESPACE_CHARS}]+$', '', 'g')"


def _mentions_sql(source_sql: str, column: str) -> str:
    return rf"""
    SELECT genre, {normalized_name_sql("item")} AS artist, count(*) AS mentions
    FROM (SELECT genre, unnest(regexp_split_to_array({column}, '[,\r\n]')) AS item FROM ({source_sql}))
    WHERE item <> '' GROUP BY ALL
    """


PASTED_NAMES = r"""
SELECT list_id, pos, 0 AS item_no, genre, line AS artist
FROM pasted_lines
WHERE layout = 'plain'
   OR layout = 'prose' AND length(line) BETWEEN 1 AND 39
   OR layout = 'alternating' AND pos % 2 <> 0
   OR layout = 'web_page' AND length(line) BETWEEN 4 AND 39
      AND NOT regexp_matches(line, '\p{Nd}|The |added|listed on')
UNION ALL
SELECT list_id, pos, (generate_subscripts(items, 1) - 1)::INT, genre, substr(unnest(items), 6)
FROM (SELECT *, string_split(line, ',') AS items FROM pasted_lines WHERE layout = 'numbered')
"""

PASTED_LIST_SUMMARY = f"""
SELECT list_id, genre, line_count, coalesce(name_count, 0) AS name_count,
       coalesce(joined, '') AS names
FROM (SELECT list_id, genre, count(*) AS line_count FROM pasted_lines GROUP BY ALL)
LEFT JOIN (
    SELECT list_id, genre, count(*) AS name_count,
           string_agg(artist, ',' ORDER BY pos, item_no) AS joined
    FROM ({PASTED_NAMES}) GROUP BY ALL
) USING (list_id, genre)
"""

PASTED_LIST_CHUNKS = f"""
SELECT list_id, genre, floor(pos / 4096)::BIGINT AS chunk, count(*) - count(item_no) AS line_count,
       count(item_no) AS name_count,
       coalesce(string_agg(artist, ',' ORDER BY pos, item_no), '') AS names
FROM (SELECT list_id, genre, pos FROM pasted_lines UNION ALL BY NAME FROM ({PASTED_NAMES}))
GROUP BY ALL
"""

_GENRE_FILES = """
SELECT file_id, string_split(file_path, '/')[-1][:-5] AS genre, body
FROM roster_files WHERE ends_with(file_path, '.txt')
"""

ROSTER_ENTRIES = f"""
SELECT file_id, item_no, genre,
       row_number() OVER (PARTITION BY genre ORDER BY file_id, item_no) - 1 AS pos, artist
FROM (
    SELECT file_id, genre, (generate_subscripts(items, 1) - 1)::INT AS item_no,
           unnest(items) AS artist
    FROM (SELECT *, string_split(body, ',') AS items FROM ({_GENRE_FILES}))
)
"""

ROSTER_ARTISTS = f"""
SELECT genre, artist_key, count(*) AS mentions, max(pos) AS last_pos
FROM (SELECT *, {artist_key_sql("artist")} AS artist_key FROM ({ROSTER_ENTRIES}))
WHERE artist_key <> '' GROUP BY ALL
"""

CURATED_NAMES = _mentions_sql(_GENRE_FILES, "body")

JOINED_ROSTERS = f"""
SELECT genre, count(*) AS artists, string_agg(artist, ',' ORDER BY artist) AS roster
FROM ({CURATED_NAMES}) GROUP BY genre
"""

ROSTER_PARTS = f"""
SELECT genre, part_no, count(*) AS artists, string_agg(artist, ',' ORDER BY artist) AS roster
FROM (
    SELECT *, (row_number() OVER (PARTITION BY genre ORDER BY artist) - 1) // 100000 AS part_no
    FROM ({CURATED_NAMES})
)
GROUP BY genre, part_no
"""

ROSTER_DUPLICATES = f"""
SELECT genre, files, coalesce(sum(mentions), 0)::BIGINT AS names_before,
       count(artist) AS names_after, names_before - names_after AS duplicates
FROM (SELECT genre, count(*) AS files FROM ({_GENRE_FILES}) GROUP BY genre)
LEFT JOIN ({CURATED_NAMES}) USING (genre)
GROUP BY genre, files
"""

MERGED_NAMES = f"""
SELECT genre, artist, kept.mentions IS NULL AS is_new,
       coalesce(pasted.mentions, 0) AS pasted_mentions
FROM ({CURATED_NAMES}) kept
FULL JOIN ({_mentions_sql(f"SELECT genre, artist AS text FROM ({PASTED_NAMES})", "text")}) pasted
USING (genre, artist)
"""

CROSS_GENRE_ARTISTS = f"""
SELECT artist_key, count(*) AS genre_count, string_agg(genre, ',' ORDER BY genre) AS genres,
       count(DISTINCT group_no) AS group_count
FROM ({ROSTER_ARTISTS}) LEFT JOIN genre_groups USING (genre)
GROUP BY artist_key HAVING count(*) > 1
"""
