"""DuckDB reference queries for each stream's expected output after all input is processed."""

from lyricmill.plans.classifiers_sql import predictions_sql, usable_texts_sql
from lyricmill.plans.collection_sql import SAVED_SONGS, TOP_SONGS
from lyricmill.plans.evaluation_sql import DEDUPLICATED_LOG
from lyricmill.plans.examples_sql import training_rows_sql
from lyricmill.plans.lyrics_sql import SONGS
from lyricmill.plans.rosters_sql import CURATED_NAMES
from lyricmill.plans.terms_sql import TERM_COUNTS, TRAINING_TERMS

ROSTER_NAMES = f"SELECT genre, artist FROM ({CURATED_NAMES})"

SONG_RANKING = f"SELECT artist_key, song_rank, song_id, popularity FROM ({TOP_SONGS})"

UPSERTED_CORPUS = f"SELECT genre, song, lookup_id, lyrics FROM ({SAVED_SONGS})"

GENRE_PREDICTIONS = f"""
SELECT doc_id, genre, predicted, score
FROM ({SONGS}) JOIN ({predictions_sql("bernoulli", texts=usable_texts_sql(SONGS))}) ON row_id = doc_id
"""

BAYES_COUNTS = f"""
SELECT group_no, term, count(*) AS doc_count, group_rows, doc_share <= 0.5 AS in_vocabulary
FROM (SELECT *, count(*) OVER (PARTITION BY group_no) AS group_rows FROM ({training_rows_sql()}))
JOIN ({TERM_COUNTS}) USING (row_id)
JOIN (SELECT term, doc_share FROM ({TRAINING_TERMS})) USING (term)
GROUP BY ALL
"""

DAILY_ACCURACY = f"""
SELECT make_timestamp(epoch_us(scored_at))::DATE AS scored_on, model, count(*) AS logged,
       count(actual = predicted) AS judged, count(*) FILTER (actual = predicted) AS correct,
       correct / nullif(judged, 0) AS accuracy
FROM ({DEDUPLICATED_LOG}) GROUP BY scored_on, model
"""
