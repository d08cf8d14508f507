"""Compare each SQL-expressible job with its reference query on sample, edge-case and empty data."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from lyricmill.plans import (
    classifiers,
    classifiers_sql,
    collection,
    collection_sql,
    evaluation,
    evaluation_sql,
    examples,
    examples_sql,
    features,
    features_sql,
    lyrics,
    lyrics_sql,
    rosters,
    rosters_sql,
    terms,
    terms_sql,
)
from lyricmill.streaming import collection as collection_streams
from lyricmill.streaming import monitoring, results_sql, songs

REFERENCE_SQL_BY_JOB = {
    rosters.clean_pasted_lists: rosters_sql.PASTED_NAMES,
    rosters.pasted_list_summary: rosters_sql.PASTED_LIST_CHUNKS,
    rosters.read_rosters: rosters_sql.ROSTER_ENTRIES,
    rosters.curate_rosters: rosters_sql.CURATED_NAMES,
    rosters.export_rosters: rosters_sql.ROSTER_PARTS,
    rosters.roster_duplicate_report: rosters_sql.ROSTER_DUPLICATES,
    rosters.merge_pasted_names: rosters_sql.MERGED_NAMES,
    rosters.cross_genre_artists: rosters_sql.CROSS_GENRE_ARTISTS,
    collection.screen_catalog_titles: collection_sql.TITLE_VERDICTS,
    collection.rescreen_corpus: collection_sql.RESCREENED_CORPUS,
    classifiers.audit_rosters: classifiers_sql.ROSTER_AUDIT,
    collection.top_songs_per_artist: collection_sql.TOP_SONGS,
    collection.match_catalog: collection_sql.MATCHED_SONGS,
    collection.unmatched_artists: collection_sql.UNMATCHED_ARTISTS,
    collection.suggest_artist_matches: collection_sql.ARTIST_SUGGESTIONS,
    collection.build_corpus: collection_sql.COLLECTED_CORPUS,
    collection.overwritten_songs: collection_sql.OVERWRITTEN_SONGS,
    collection.collection_funnel: collection_sql.COLLECTION_FUNNEL,
    collection.flatten_lookup_songs: collection_sql.LOOKUP_SONG_STATUSES,
    collection.save_lookup_songs: collection_sql.SAVED_SONGS,
    collection.pending_lookups: collection_sql.PENDING_LOOKUPS,
    collection.refresh_corpus: collection_sql.REFRESHED_CORPUS,
    collection.export_corpus_tree: collection_sql.EXPORTED_FILE_COUNTS,
    lyrics.valid_lyric_lines: lyrics_sql.VALID_LINES,
    lyrics.song_structure: lyrics_sql.SONG_STRUCTURE,
    lyrics.tokenize_lyrics: lyrics_sql.SONG_TOKENS,
    lyrics.lemmatize_tokens: lyrics_sql.TOKEN_LEMMAS,
    lyrics.clean_lyrics: lyrics_sql.CLEANED_LYRICS,
    lyrics.lexicon_coverage: lyrics_sql.LEXICON_COVERAGE,
    lyrics.line_polarity: lyrics_sql.LINE_POLARITY,
    lyrics.song_sentiment: lyrics_sql.SONG_SENTIMENT,
    lyrics.artist_sentiment: lyrics_sql.ARTIST_SENTIMENT,
    features.genre_song_counts: features_sql.GENRE_SONG_COUNTS,
    features.accepted_song_totals: features_sql.ACCEPTED_SONG_TOTALS,
    features.refresh_song_features: features_sql.REFRESHED_FEATURES,
    features.export_feature_csv: features_sql.EXPORTED_FEATURES,
    features.load_feature_csv: features_sql.PARSED_CSV_LINES,
    features.validate_feature_table: features_sql.RULE_VIOLATIONS,
    features.genre_lyric_profile: features_sql.GENRE_PROFILES,
    examples.clean_feature_table: examples_sql.CLEANED_ROWS,
    examples.training_funnel: examples_sql.TRAINING_FUNNEL,
    examples.balance_genres: examples_sql.BALANCED_GENRES,
    examples.attach_flags_by_position: examples_sql.FLAGS_BY_POSITION,
    examples.stratified_folds: examples_sql.STRATIFIED_FOLDS,
    examples.balanced_class_weights: examples_sql.CLASS_WEIGHTS,
    terms.ngram_term_counts: terms_sql.TERM_COUNTS,
    terms.approx_common_terms: terms_sql.COMMON_TERMS,
    terms.fit_vocabulary: terms_sql.VOCABULARY,
    terms.term_weights: terms_sql.TERM_WEIGHTS,
    terms.term_presence: terms_sql.TERM_PRESENCE,
    classifiers.multinomial_nb_fit: classifiers_sql.MULTINOMIAL_MODEL,
    classifiers.bernoulli_nb_fit: classifiers_sql.BERNOULLI_MODEL,
    classifiers.multinomial_nb_predict: classifiers_sql.MULTINOMIAL_PREDICTIONS,
    classifiers.bernoulli_nb_predict: classifiers_sql.BERNOULLI_PREDICTIONS,
    classifiers.top_terms_per_group: classifiers_sql.TOP_TERMS,
    classifiers.predict_subgenre: classifiers_sql.SUBGENRE_PREDICTIONS,
    classifiers.genre_error_breakdown: classifiers_sql.GENRE_ERRORS,
    classifiers.holdout_confusion_matrix: classifiers_sql.HOLDOUT_CONFUSION,
    classifiers.classify_catalog_songs: classifiers_sql.CATALOG_PREDICTIONS,
    evaluation.hard_vote: evaluation_sql.MAJORITY_VOTES,
    evaluation.confusion_matrix: evaluation_sql.CONFUSION_MATRICES,
    evaluation.classification_report: evaluation_sql.CLASS_REPORTS,
    evaluation.ensemble_gain: evaluation_sql.ENSEMBLE_GAIN,
    collection_streams.stream_roster_names: results_sql.ROSTER_NAMES,
    collection_streams.stream_top_songs: results_sql.SONG_RANKING,
    collection_streams.stream_corpus_upsert: results_sql.UPSERTED_CORPUS,
    songs.stream_song_features: features_sql.UNCAPPED_FEATURES,
    songs.stream_genre_predictions: results_sql.GENRE_PREDICTIONS,
    monitoring.stream_bayes_counts: results_sql.BAYES_COUNTS,
    monitoring.stream_daily_accuracy: results_sql.DAILY_ACCURACY,
}


@pytest.fixture(scope="module")
def warehouses(sample, awkward, empty):
    return {"sample": sample, "awkward": awkward, "empty": empty}


@pytest.fixture(
    scope="module", params=REFERENCE_SQL_BY_JOB, ids=lambda job: job.__name__
)
def job(request):
    return request.param


@pytest.fixture(scope="module")
def comparisons(spark, warehouses, job):
    """Run a job's comparisons concurrently, since each mostly waits for Spark."""

    def compare(warehouse) -> None:
        warehouse.assert_matches(job(spark, warehouse.path), REFERENCE_SQL_BY_JOB[job])

    with ThreadPoolExecutor() as pool:
        return {
            name: pool.submit(compare, warehouse)
            for name, warehouse in warehouses.items()
        }


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_job_matches_reference_sql(comparisons, tables):
    comparisons[tables].result()
