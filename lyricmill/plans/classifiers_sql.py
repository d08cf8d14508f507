"""Reference implementation of the Naive Bayes classifiers in DuckDB SQL.

These queries fit each model separately and compute the full class-by-term probability matrix,
which is easy to read but only feasible for small tables.
"""

from lyricmill.plans.collection_sql import CURRENT_SONGS, TOP_SONGS
from lyricmill.plans.examples_sql import training_rows_sql
from lyricmill.plans.lyrics_sql import cleaned
from lyricmill.plans.rosters_sql import ROSTER_ARTISTS
from lyricmill.plans.terms_sql import TERM_COUNTS

_TRAINING_ROWS = training_rows_sql()
_TEST_ROWS = (
    "SELECT * FROM song_features WHERE is_training = 0 AND cleaned_lyrics IS NOT NULL"
)
_ALPHA = "0.02864::DOUBLE"

# Score contributions per model: (weight of each term in the text, bias from each vocabulary term).
_SCORE_PARTS = {
    "multinomial": ("x * ln(theta)", "0"),
    "bernoulli": ("ln(p / (1-p))", "ln(1 - p)"),
}


def _term_counts_sql(texts: str) -> str:
    return TERM_COUNTS.replace("FROM song_features", f"FROM ({texts})")


def _model_ctes(training_sql: str) -> str:
    """Return CTEs ending in `model`: (label, term, mass, docs, theta, p)."""
    return f"""
    examples AS MATERIALIZED ({training_sql}),
    counts AS MATERIALIZED ({_term_counts_sql("FROM examples")}),
    classes AS (SELECT label, count(*) AS size FROM examples GROUP BY label),
    vocabulary AS MATERIALIZED (
        SELECT term FROM counts GROUP BY term
        HAVING count(*) <= 0.5 * (SELECT count(*) FROM examples)
    ), evidence AS (
        SELECT label, term, sum(x) AS mass, count(*) AS docs
        FROM ({_unit_vectors_sql("FROM counts")}) JOIN examples USING (row_id) GROUP BY ALL
    ), grid AS (
        SELECT label, size, term, coalesce(mass, 0) AS mass, coalesce(docs, 0) AS docs
        FROM (SELECT *, unnest((SELECT list(term) FROM vocabulary)) AS term FROM classes)
        LEFT JOIN evidence USING (label, term)
    ), model AS MATERIALIZED (
        SELECT *, sum(mass + {_ALPHA}) OVER (PARTITION BY label) AS class_mass,
               (mass + {_ALPHA}) / class_mass AS theta,
               (docs + {_ALPHA}) / (size + 2 * {_ALPHA}) AS p
        FROM grid
    )
    """


def _unit_vectors_sql(counts_sql: str) -> str:
    return f"""
    SELECT row_id, term,
           occurrences / sqrt(sum(occurrences * occurrences) OVER (PARTITION BY row_id)) AS x
    FROM ({counts_sql}) SEMI JOIN vocabulary USING (term)
    """


def _scores(model_type: str, training_sql: str, texts: str) -> str:
    weight_expr, bias_expr = _SCORE_PARTS[model_type]
    return f"""
    WITH {_model_ctes(training_sql)}, tested AS MATERIALIZED ({texts})
    SELECT row_id, label, coalesce(gain, 0) + coalesce(base, 0) AS score
    FROM (SELECT row_id, unnest((SELECT list(label) FROM classes)) AS label FROM tested)
    LEFT JOIN (SELECT label, fsum({bias_expr}) AS base FROM model GROUP BY label) USING (label)
    LEFT JOIN (
        SELECT row_id, label, fsum({weight_expr}) AS gain
        FROM ({_unit_vectors_sql(_term_counts_sql("FROM tested"))}) JOIN model USING (term) GROUP BY ALL
    ) USING (row_id, label)
    """


def _argmax_sql(scores_sql: str) -> str:
    return f"""
    SELECT row_id, min(label) AS predicted, max(score) AS score
    FROM (FROM ({scores_sql}) QUALIFY score >= max(score) OVER (PARTITION BY row_id) - 1e-9)
    GROUP BY row_id
    """


def predictions_sql(model_type: str, texts: str = _TEST_ROWS) -> str:
    """Return SQL for (row_id, predicted, score) from the "multinomial" or "bernoulli" model."""
    return _argmax_sql(_scores(model_type, _TRAINING_ROWS, texts))


def usable_texts_sql(songs_sql: str) -> str:
    """Return SQL that cleans (doc_id, lyrics) rows and drops short texts, keyed by `row_id`."""
    return f"SELECT doc_id AS row_id, cleaned_lyrics FROM ({cleaned(songs_sql)}) WHERE long_enough"


def _test_predictions_sql(model_type: str) -> str:
    return f"""
    SELECT row_id, group_no, predicted, score
    FROM ({_TEST_ROWS}) JOIN ({predictions_sql(model_type)}) USING (row_id)
    """


MULTINOMIAL_MODEL = f"""
WITH {_model_ctes(_TRAINING_ROWS)}
SELECT label AS group_no, term, ln(theta) AS log_prob FROM model WHERE mass > 0
UNION ALL SELECT label, '<other>', ln({_ALPHA} / max(class_mass)) FROM model GROUP BY label
"""

BERNOULLI_MODEL = f"""
WITH {_model_ctes(_TRAINING_ROWS)}
SELECT label AS group_no, term, ln(p / (1 - p)) AS weight FROM model WHERE docs > 0
UNION ALL SELECT label, '<other>', ln({_ALPHA} / (size + {_ALPHA})) FROM classes
UNION ALL SELECT label, '<bias>', coalesce(fsum(ln(1 - p)), 0)
FROM classes LEFT JOIN model USING (label) GROUP BY label
"""

MULTINOMIAL_PREDICTIONS = _test_predictions_sql("multinomial")

BERNOULLI_PREDICTIONS = _test_predictions_sql("bernoulli")

TOP_TERMS = f"""
WITH {_model_ctes(_TRAINING_ROWS)}, leads AS (
    SELECT label, term, mass, ln(theta) - max(ln(theta)) OVER (
        PARTITION BY term ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
        EXCLUDE CURRENT ROW) AS advantage
    FROM model
)
SELECT label AS group_no,
       (row_number() OVER (PARTITION BY label ORDER BY round(advantage, 9) DESC, term))::INT
           AS term_rank,
       term, advantage
FROM leads WHERE mass > 0 AND advantage IS NOT NULL QUALIFY term_rank <= 25
"""

SUBGENRE_PREDICTIONS = f"""
WITH scores AS MATERIALIZED ({_scores("multinomial", training_rows_sql("genre"), _TEST_ROWS)}),
     winners AS (SELECT row_id, predicted FROM ({_argmax_sql("FROM scores")})),
     rest AS (SELECT scores.* FROM scores JOIN winners USING (row_id) WHERE label <> predicted)
SELECT row_id, genre, predicted, runner_up
FROM ({_TEST_ROWS}) JOIN winners USING (row_id)
LEFT JOIN (SELECT row_id, predicted AS runner_up FROM ({_argmax_sql("FROM rest")})) USING (row_id)
"""

GENRE_ERRORS = f"""
WITH answers AS (
    SELECT model, genre, if(predicted = group_no, NULL, predicted) AS mistake, count(*) AS songs
    FROM (
        SELECT 'multinomial' AS model, * FROM ({predictions_sql("multinomial")})
        UNION ALL SELECT 'bernoulli', * FROM ({predictions_sql("bernoulli")})
    )
    JOIN song_features USING (row_id) WHERE genre IS NOT NULL AND group_no IS NOT NULL GROUP BY ALL
)
SELECT model, genre, sum(songs)::BIGINT AS tested,
       coalesce(sum(songs) FILTER (mistake IS NULL), 0)::BIGINT AS correct,
       correct / tested AS accuracy,
       first(mistake ORDER BY songs DESC, mistake) FILTER (mistake IS NOT NULL) AS mistaken_for
FROM answers GROUP BY model, genre
"""

HOLDOUT_CONFUSION = f"""
WITH judged AS MATERIALIZED (
    SELECT row_id, group_no AS actual, predicted FROM ({MULTINOMIAL_PREDICTIONS})
    WHERE group_no IS NOT NULL
), seen AS (SELECT list_distinct(list(actual) || list(predicted)) AS labels FROM judged)
SELECT actual, predicted, count(row_id) AS songs
FROM (SELECT *, unnest(labels) AS predicted FROM (SELECT *, unnest(labels) AS actual FROM seen))
LEFT JOIN judged USING (actual, predicted) GROUP BY ALL
"""

_CATALOG_TEXTS = usable_texts_sql(
    f"SELECT song_id AS doc_id, lyrics FROM ({CURRENT_SONGS})"
)

CATALOG_PREDICTIONS = f"""
SELECT song_id, artist, predicted, score
FROM ({CURRENT_SONGS}) JOIN ({predictions_sql("multinomial", texts=_CATALOG_TEXTS)}) ON row_id = song_id
"""

ROSTER_AUDIT = f"""
WITH listed AS (
    SELECT artist_key, list_distinct(list(group_no)) AS listed_groups
    FROM ({ROSTER_ARTISTS}) LEFT JOIN genre_groups USING (genre) GROUP BY artist_key
), tallies AS (
    SELECT artist_key, predicted, count(*) AS votes_for
    FROM ({TOP_SONGS}) JOIN ({CATALOG_PREDICTIONS}) USING (song_id) GROUP BY ALL
)
SELECT artist_key, (sum(votes_for) OVER own)::BIGINT AS songs, predicted, votes_for,
       coalesce(len(listed_groups), 0) AS group_count,
       (sum(if(list_contains(listed_groups, predicted), votes_for, 0)) OVER own)::BIGINT
           AS agreeing_songs,
       CASE WHEN listed_groups IS NULL THEN 'unlisted' WHEN len(listed_groups) = 0 THEN 'no_group'
            WHEN list_contains(listed_groups, predicted) THEN 'confirmed'
            ELSE 'contradicted' END AS verdict
FROM tallies LEFT JOIN listed USING (artist_key)
WINDOW own AS (PARTITION BY artist_key)
QUALIFY row_number() OVER (PARTITION BY artist_key ORDER BY votes_for DESC, predicted) = 1
"""
