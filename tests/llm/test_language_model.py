"""Test the n-gram automaton's probabilities against a recursive reference implementation."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lyricmill.llm import language_model
from lyricmill.llm.language_model import score_documents
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    split_ascii_words,
    generate_text,
    table,
    get_texts_by_id,
)
from tests.support import assert_rows_equal

END_TOKEN = ""


def ngrams(text: str, order: int) -> list[tuple[str, ...]]:
    """Return the n-gram ending at each token, using the end token as the initial context."""
    tokens = (END_TOKEN, *split_ascii_words(text), END_TOKEN)
    return [tokens[max(stop - order, 0) : stop] for stop in range(2, len(tokens) + 1)]


class ReferenceLanguageModel:
    def __init__(self, texts: list[str], order: int, prior: float):
        longest_ngrams = [gram for text in texts for gram in ngrams(text, order)]
        self.counts = Counter(
            gram[start:] for gram in longest_ngrams for start in range(len(gram))
        )
        self.words = [gram[0] for gram in self.counts if len(gram) == 1]
        self.tokens = len(longest_ngrams)
        self.prior = prior

    def probability(self, gram: tuple[str, ...]) -> float:
        if len(gram) == 1:
            return (self.counts[gram] + 0.5) / (
                self.tokens + 0.5 * (len(self.words) + 1)
            )
        backoff_prob = self.probability(gram[1:])
        context_count = self.counts[gram[:-1]]
        prior_mass = self.prior * math.sqrt(context_count)
        return (
            (self.counts[gram] + prior_mass * backoff_prob)
            / (context_count + prior_mass)
            if context_count
            else backoff_prob
        )


def test_reference_probabilities_sum_to_one_for_any_context():
    model = ReferenceLanguageModel(["a b a b c", "", "b a"], order=3, prior=2.0)
    for context in [(END_TOKEN,), (END_TOKEN, "a"), ("a", "b"), ("c", "a"), ("x", "y")]:
        total = sum(
            model.probability((*context, word)) for word in [*model.words, "unknown"]
        )
        assert total == pytest.approx(1)


@pytest.mark.parametrize(("order", "max_fan_out"), [(1, 64), (3, 64), (4, 64), (3, 2)])
def test_scores_match_reference_across_many_blocks(
    spark, monkeypatch, order, max_fan_out
):
    monkeypatch.setattr(language_model, "_BLOCK_BYTES", 600)
    rows = EDGE_CASE_ROWS + [(100 + n, generate_text(n, n % 9)) for n in range(50)]
    texts = get_texts_by_id(rows)
    training_ids = {doc_id for doc_id in texts if doc_id % 3 and doc_id != 4}
    model = ReferenceLanguageModel(
        [texts[doc_id] for doc_id in training_ids], order, prior=2.0
    )

    expected = []
    for doc_id, text in texts.items():
        grams = ngrams(text, order)
        in_vocab_count = sum(gram[-1:] in model.counts for gram in grams)
        unigram_score = sum(math.log10(model.probability(gram[-1:])) for gram in grams)
        score = sum(math.log10(model.probability(gram)) for gram in grams)
        counts = len(grams), in_vocab_count, model.tokens
        expected.append(
            (doc_id, doc_id not in training_ids, *counts, unigram_score, score)
        )
    is_training = F.nullif("doc_id", F.lit(4)) % 3 != 0
    scores_df = score_documents(
        table(spark, rows), is_training, order, 2.0, max_fan_out
    )
    assert_rows_equal(scores_df, expected)


def test_all_tokens_are_out_of_vocabulary_without_training_data(spark):
    scores_df = score_documents(table(spark, [(1, "a b")]), learns=False)
    assert_rows_equal(scores_df, [(1, True, 3, 0, 0, 0.0, 0.0)])
