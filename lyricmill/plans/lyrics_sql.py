"""Independent DuckDB SQL reference implementations of the lyrics transformations.

The library uses array operations and a few complex regexes; these queries apply the rules step by
step, with one row per line or word. Each function takes a query that returns (doc_id, lyrics).
"""

from lyricmill.plans.collection_sql import RANKED_SONGS
from lyricmill.plans.rosters_sql import WHITESPACE_CHARS

FILES = "SELECT * FROM lyric_files"
SONGS = f"{FILES} WHERE ends_with(song, '.txt') AND genre <> 'all_artists'"

_LINE_BREAK_PATTERN = r"\r\n|[\n\r\x0b\x0c\x1c-\x1e\x85\x{2028}\x{2029}]"
_SECTION_WORD_PATTERN = "verse|chorus|hook|couplet|pont|intro|outro|refrain|bridge|interlude|instrumental|guitar solo"
_TOKEN_DELIMITER_PATTERN = (
    rf"""[{WHITESPACE_CHARS};@#$%&?!*()\[\]{{}}<>"`«»“”„‘’]|--|\.\.+"""
)
_ALPHANUMERIC_PATTERN = r"[\p{L}\p{N}]+"
_CAPITAL, _SMALL_LETTER = r"\p{Lu}", r"\p{Ll}"


def _lines_sql(songs: str) -> str:
    return f"""
    SELECT doc_id, line_no, line, NOT (
               regexp_full_match(line, '[{WHITESPACE_CHARS}]+') OR contains(line, ']') OR contains(line, ')')
               OR len(regexp_extract_all(line, '[^{WHITESPACE_CHARS}]+')) <= 5
                  AND regexp_matches(lower(line), '{_SECTION_WORD_PATTERN}')
           ) AS sung
    FROM (
        SELECT doc_id, len(pieces) AS piece_count,
               (generate_subscripts(pieces, 1) - 1)::INT AS line_no, unnest(pieces) AS line
        FROM (SELECT doc_id, regexp_split_to_array(lyrics, '{_LINE_BREAK_PATTERN}') AS pieces FROM ({songs}))
    )
    WHERE line <> '' OR line_no < piece_count - 1
    """


def structure_sql(songs: str) -> str:
    """Return SQL for each song's line count, section count and concatenated lines."""
    return f"""
    WITH ahead AS (
        SELECT *, list(line) OVER (
            PARTITION BY doc_id ORDER BY line_no ROWS BETWEEN 1 FOLLOWING AND 4 FOLLOWING) AS later
        FROM ({_lines_sql(songs)})
    ), stanzas AS (
        SELECT *, if(contains(later[1], ']'), later[2:4], later[1:3]) AS stanza FROM ahead
    )
    SELECT doc_id, (count(*) FILTER (sung))::INT AS line_cnt,
           (count(*) FILTER (line = '' AND len(stanza) = 3 AND NOT list_contains(stanza, '')))::INT
               AS verse_chorus_cnt,
           coalesce(string_agg(line, ' ' ORDER BY line_no) FILTER (sung), '') AS lyric_lines
    FROM ({songs}) LEFT JOIN stanzas USING (doc_id) GROUP BY doc_id
    """


def _tokens_sql(songs: str) -> str:
    return rf"""
    WITH cut AS (
        SELECT doc_id, line_no, string_split(regexp_replace(regexp_replace(
                   regexp_replace(lower(line), '{_TOKEN_DELIMITER_PATTERN}', ' ', 'g'),
                   '[,:]+([^0-9,:]|$)', ' \1', 'g'), '[,:]+([,:])', ' \1', 'g'), ' ') AS pieces
        FROM ({_lines_sql(songs)}) WHERE sung
    ), stems AS (
        SELECT doc_id, line_no, generate_subscripts(pieces, 1) AS piece_no,
               regexp_replace(regexp_replace(unnest(pieces), '\.$', ''),
                              '(n''t|''s|''m|''d|''ll|''re|''ve|'')$', '') AS stem
        FROM cut
    ), halved AS (
        SELECT *, if(stem IN ('cannot', 'gimme', 'gonna', 'gotta', 'lemme', 'wanna'),
                     [stem[:3], stem[4:]], [stem]) AS halves
        FROM stems WHERE regexp_full_match(stem, '{_ALPHANUMERIC_PATTERN}')
    )
    SELECT doc_id, [line_no, piece_no, generate_subscripts(halves, 1)] AS place,
           unnest(halves) AS token
    FROM halved
    """


def _lemmas(tokens: str) -> str:
    return f"""
    WITH counted AS (
        SELECT token, count(*) AS occurrences FROM ({tokens})
        WHERE token NOT IN (SELECT word FROM stop_words) GROUP BY token
    ), irregular AS (
        SELECT unnest(irregular_forms) AS token, lemma AS candidate FROM noun_lexicon
    ), endings(plural, singular) AS (
        VALUES ('s', ''), ('ses', 's'), ('ves', 'f'), ('xes', 'x'), ('zes', 'z'), ('ches', 'ch'),
               ('shes', 'sh'), ('men', 'man'), ('ies', 'y')
    ), candidates AS (
        SELECT token, token AS candidate FROM counted
        UNION ALL SELECT token, candidate FROM irregular
        UNION ALL SELECT token, left(token, length(token) - length(plural)) || singular
        FROM (FROM counted ANTI JOIN irregular USING (token))
        JOIN endings ON ends_with(token, plural)
    ), best AS (
        SELECT token,
               first(candidate ORDER BY length(candidate), candidate <> token, candidate) AS noun
        FROM candidates WHERE candidate IN (SELECT lemma FROM noun_lexicon) GROUP BY token
    )
    SELECT token, coalesce(noun, token) AS lemma, noun IS NOT NULL AS is_noun, occurrences
    FROM counted LEFT JOIN best USING (token)
    """


def cleaned(songs: str) -> str:
    """Return SQL for each song's cleaned text and whether it meets the minimum length."""
    return f"""
    WITH tokens AS MATERIALIZED ({_tokens_sql(songs)}),
         lemmas AS (FROM tokens JOIN ({_lemmas("FROM tokens")}) USING (token))
    SELECT doc_id, coalesce(string_agg(lemma, ' ' ORDER BY place), '') AS cleaned_lyrics,
           length(cleaned_lyrics) >= 400 AS long_enough
    FROM ({songs}) LEFT JOIN lemmas USING (doc_id) GROUP BY doc_id
    """


def _apply_modifier_sql(value: str, distance: int, decay: float) -> str:
    weight = f"lag(weight, {distance}) OVER in_line"
    return f"""
    CASE lag(kind, {distance}) OVER in_line
        WHEN 'booster' THEN {value} + if({value} > 0, 1, -1) * {weight} * {decay}
        WHEN 'negator' THEN {value} * {weight}
        ELSE {value} END
    """


def _polarity_sql(songs: str) -> str:
    line_window = "WINDOW in_line AS (PARTITION BY doc_id, line_no ORDER BY place)"
    return f"""
    WITH scored AS MATERIALIZED (
        SELECT *, regexp_extract_all(line, '[^{WHITESPACE_CHARS}]+') AS pieces,
               len(string_split(line, '!')) - 1 AS cries, len(string_split(line, '?')) - 1 AS asks
        FROM ({_lines_sql(songs)}) WHERE sung AND len(string_split(line, ' ')) >= 3
    ), words AS (
        SELECT *, regexp_matches(word, '{_CAPITAL}')
                  AND NOT regexp_matches(word, '{_SMALL_LETTER}') AS shouted
        FROM (
            SELECT doc_id, line_no, generate_subscripts(pieces, 1) AS place,
                   regexp_replace(unnest(pieces), '^[[:punct:]]+|[[:punct:]]+$', '', 'g') AS word
            FROM scored
        )
        LEFT JOIN sentiment_lexicon ON token = lower(word) WHERE length(word) > 1
    ), stressed AS (
        SELECT *, min(place) FILTER (lower(word) = 'but') OVER whole AS but,
               CASE WHEN kind = 'valence' THEN weight + if(weight > 0, 0.733, -0.733)
                    * (shouted AND NOT bool_and(shouted) OVER whole)::INT END AS v0
        FROM words WINDOW whole AS (PARTITION BY doc_id, line_no)
    ),
    one_back AS (SELECT *, {_apply_modifier_sql("v0", 1, 1.0)} AS v1 FROM stressed {line_window}),
    two_back AS (SELECT *, {_apply_modifier_sql("v1", 2, 0.95)} AS v2 FROM one_back {line_window}),
    three_back AS (SELECT *, {_apply_modifier_sql("v2", 3, 0.9)} AS v3 FROM two_back {line_window}),
    sums AS (
        SELECT doc_id, line_no,
               sum(v3 * CASE WHEN place < but THEN 0.5 WHEN place > but THEN 1.5 ELSE 1 END) AS raw
        FROM three_back GROUP BY ALL
    ), emphasised AS (
        SELECT doc_id, line_no, if(abs(raw) >= 1e-9, raw + sign(raw) * (least(cries, 4) * 0.292
               + CASE WHEN asks > 3 THEN 0.96 WHEN asks > 1 THEN asks * 0.18 ELSE 0 END), 0) AS s
        FROM scored LEFT JOIN sums USING (doc_id, line_no)
    )
    SELECT doc_id, line_no, round(s / sqrt(s * s + 15), 4) AS compound,
           CASE WHEN compound >= 0.5 THEN 'positive' WHEN compound <= -0.5 THEN 'negative'
                ELSE 'neutral' END AS bucket
    FROM emphasised
    """


def sentiment_sql(songs: str) -> str:
    """Return SQL for each song's scored line count and four sentiment metrics."""
    return f"""
    SELECT doc_id, count(compound)::INT AS scored_lines,
           coalesce(100 * avg((bucket = 'positive')::INT), 0) AS pos_sentiment,
           coalesce(100 * avg((bucket = 'neutral')::INT), 0) AS neut_sentiment,
           coalesce(100 * avg((bucket = 'negative')::INT), 0) AS neg_sentiment,
           coalesce(100 * avg(compound::DECIMAL(5, 4)), 0) AS total_sentiment
    FROM ({songs}) LEFT JOIN ({_polarity_sql(songs)}) USING (doc_id) GROUP BY doc_id
    """


VALID_LINES = f"SELECT doc_id, line_no, line FROM ({_lines_sql(FILES)}) WHERE sung"

SONG_STRUCTURE = structure_sql(FILES)

SONG_TOKENS = f"""
SELECT doc_id, coalesce(string_agg(token, ' ' ORDER BY place), '') AS tokens,
       count(token)::INT AS token_cnt
FROM lyric_files LEFT JOIN ({_tokens_sql(FILES)}) USING (doc_id) GROUP BY doc_id
"""

TOKEN_LEMMAS = _lemmas(_tokens_sql(FILES))

CLEANED_LYRICS = cleaned(FILES)

LEXICON_COVERAGE = f"""
WITH found AS MATERIALIZED ({_tokens_sql(SONGS)})
SELECT genre, count(token) AS tokens, count(DISTINCT token) AS distinct_tokens,
       count(*) FILTER (token IN (SELECT word FROM stop_words)) AS stop_tokens,
       count(*) FILTER (is_noun) AS noun_tokens,
       count(*) FILTER (kind = 'valence') AS valence_tokens
FROM ({SONGS})
LEFT JOIN found USING (doc_id)
LEFT JOIN ({_lemmas("FROM found")}) USING (token)
LEFT JOIN sentiment_lexicon USING (token)
GROUP BY genre
"""

LINE_POLARITY = _polarity_sql(FILES)

SONG_SENTIMENT = sentiment_sql(FILES)

ARTIST_SENTIMENT = f"""
WITH taken AS MATERIALIZED (SELECT artist_key, song_id AS doc_id, lyrics FROM ({RANKED_SONGS}))
SELECT artist_key, count(*) AS songs, sum(figures.scored_lines)::BIGINT AS scored_lines,
       sum(pos_sentiment * figures.scored_lines / 100)::BIGINT AS positive_lines,
       sum(neg_sentiment * figures.scored_lines / 100)::BIGINT AS negative_lines,
       avg(total_sentiment) AS mean_sentiment
FROM taken JOIN ({sentiment_sql("FROM taken")}) figures USING (doc_id) GROUP BY artist_key
"""
