"""Reference implementation of the prediction log reports in DuckDB SQL."""

DEDUPLICATED_LOG = "SELECT DISTINCT * FROM prediction_log"

_LABELLED_PREDICTIONS = f"SELECT * FROM ({DEDUPLICATED_LOG}) WHERE actual IS NOT NULL AND predicted IS NOT NULL"
_CLASSES = f"SELECT DISTINCT run_id, model, unnest([actual, predicted]) AS label FROM ({_LABELLED_PREDICTIONS})"

MAJORITY_VOTES = f"""
SELECT run_id, example_id, first(predicted ORDER BY votes DESC, predicted) AS vote,
       max(votes)::INT AS votes_for, sum(votes)::INT AS votes_cast
FROM (
    SELECT run_id, example_id, predicted, count(predicted) AS votes
    FROM ({DEDUPLICATED_LOG}) GROUP BY ALL
)
GROUP BY run_id, example_id
"""

CONFUSION_MATRICES = f"""
SELECT run_id, model, actual, predicted, count(example_id) AS songs
FROM (SELECT run_id, model, label AS actual FROM ({_CLASSES}))
JOIN (SELECT run_id, model, label AS predicted FROM ({_CLASSES})) USING (run_id, model)
LEFT JOIN ({_LABELLED_PREDICTIONS}) USING (run_id, model, actual, predicted)
GROUP BY ALL
"""

CLASS_REPORTS = f"""
WITH counts AS (
    SELECT run_id, model, label, count(*) FILTER (actual = label) AS truly,
           count(*) FILTER (predicted = label) AS named,
           count(*) FILTER (actual = label AND predicted = label) AS hits
    FROM ({_CLASSES}) JOIN ({_LABELLED_PREDICTIONS}) USING (run_id, model) GROUP BY ALL
), figures AS (
    SELECT *, if(hits = 0, 0, hits / named) AS p, if(hits = 0, 0, hits / truly) AS r,
           if(hits = 0, 0, 2 * p * r / (p + r)) AS f
    FROM counts
)
SELECT run_id, model, label::VARCHAR AS entry,
       (SELECT min(report_name) FROM genre_groups WHERE group_no = label) AS class_name,
       p AS "precision", r AS recall, f AS f1, truly AS support
FROM figures
UNION ALL
SELECT run_id, model, 'macro', NULL, avg(p), avg(r), avg(f), sum(truly)::BIGINT
FROM figures GROUP BY run_id, model
UNION ALL
SELECT run_id, model, 'weighted', NULL, sum(p * truly) / sum(truly), sum(r * truly) / sum(truly),
       sum(f * truly) / sum(truly), sum(truly)::BIGINT
FROM figures GROUP BY run_id, model
UNION ALL
SELECT run_id, model, 'accuracy', NULL, right_share, right_share, right_share, songs
FROM (
    SELECT run_id, model, avg((actual = predicted)::INT) AS right_share, count(*) AS songs
    FROM ({_LABELLED_PREDICTIONS}) GROUP BY ALL
)
"""

ENSEMBLE_GAIN = f"""
SELECT run_id, model, count(*) AS songs, avg((predicted = actual)::INT) AS model_accuracy,
       avg((vote = actual)::INT) AS vote_accuracy,
       count(*) FILTER (vote = actual AND predicted <> actual) AS rescued,
       count(*) FILTER (vote <> actual AND predicted = actual) AS spoiled
FROM ({_LABELLED_PREDICTIONS}) JOIN ({MAJORITY_VOTES}) USING (run_id, example_id) GROUP BY run_id, model
"""
