"""Line-level sentiment scoring based on VADER (Hutto and Gilbert, 2014), without idiom rules."""

from __future__ import annotations

import re
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from lyricmill.functions.arrays import array_sum, let
from lyricmill.functions.strings import NON_SPACE, SPACE

# Published VADER constants.
CAPITALS_BOOST = 0.733
BOOSTER_DECAY = (1.0, 0.95, 0.9)
BEFORE_BUT, AFTER_BUT = 0.5, 1.5
EXCLAMATION_BOOST, MOST_EXCLAMATIONS = 0.292, 4
QUESTION_BOOST, MANY_QUESTIONS_BOOST = 0.18, 0.96
NORMALISER = 15

# Minimum absolute compound score for a line to count as positive or negative.
POLAR_THRESHOLD = 0.5
COMPOUND_DECIMALS = 4

_NEUTRAL_EPSILON = 1e-9
_WORD_EDGE = f"[^{SPACE}{re.escape(string.punctuation)}]"


def is_scorable(line: Column) -> Column:
    """Check whether a line has at least three space-separated fields, as required for scoring."""
    return F.substring_index(line, " ", 2) != line


def sentiment_words(line: Column) -> Column:
    """Split on whitespace, strip outer punctuation and keep tokens of two or more characters."""
    return F.regexp_extract_all(line, F.lit(f"{_WORD_EDGE}{NON_SPACE}*{_WORD_EDGE}"), 0)


def compound_score(line: Column, words: Column, entries: Column) -> Column:
    """Compute a line's compound sentiment score, between -1 and 1.

    Args:
        line: the line text. Exclamation and question marks add emphasis.
        words: the line's `sentiment_words`.
        entries: the lexicon entry (valence, boost, factor, contrast) for each word, or null.
    """

    def score_words(context: Column) -> Column:
        def score_word(entry: Column, index: Column) -> Column:
            is_emphasized = context["mixed_case"] & _is_upper_case(F.get(words, index))
            base = _boost(
                entry["valence"], F.when(is_emphasized, CAPITALS_BOOST).otherwise(0.0)
            )
            value = _apply_modifiers(base, entries, index) * _contrast_weight(
                index, context["but"]
            )
            return F.when(entry["valence"].isNotNull(), value)

        return F.transform(entries, score_word)

    def normalize(total: Column) -> Column:
        return F.round(total / F.sqrt(total * total + NORMALISER), COMPOUND_DECIMALS)

    def finalize(total: Column) -> Column:
        is_nonzero = F.abs(total) >= _NEUTRAL_EPSILON
        return F.when(
            is_nonzero, let(_boost(total, _punctuation_emphasis(line)), normalize)
        ).otherwise(0.0)

    context = F.struct(
        F.exists(words, lambda word: ~_is_upper_case(word)).alias("mixed_case"),
        (F.array_position(entries["contrast"], True) - 1).alias("but"),
    )
    has_valence = F.array_max(entries["valence"]).isNotNull()
    return F.when(
        has_valence, let(array_sum(let(context, score_words)), finalize)
    ).otherwise(0.0)


def polarity_bucket(compound: Column, threshold: float = POLAR_THRESHOLD) -> Column:
    """Classify a compound score as "positive", "negative" or "neutral"."""
    return (
        F.when(compound >= threshold, "positive")
        .when(compound <= -threshold, "negative")
        .otherwise("neutral")
    )


def _is_upper_case(word: Column) -> Column:
    return word.rlike(r"\A(?=\P{Ll}*+\z)\P{Lu}*+\p{Lu}")


def _boost(value: Column, amount: Column) -> Column:
    """Shift a value away from zero by `amount`."""
    return F.when(value > 0, value + amount).otherwise(value - amount)


def _apply_modifiers(valence: Column, entries: Column, index: Column) -> Column:
    """Apply the boosters and negators that precede a word, nearest first."""
    decays = F.lit(list(BOOSTER_DECAY))

    def apply_modifier(value: Column, distance: Column) -> Column:
        modifier = F.get(entries, index - distance)
        boosted = _boost(value, modifier["boost"] * F.element_at(decays, distance))
        return F.coalesce(boosted, value * modifier["factor"], value)

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(len(BOOSTER_DECAY))), valence, apply_modifier
    )


def _contrast_weight(index: Column, but_index: Column) -> Column:
    """Weight words after "but" higher than words before it. `but_index` is -1 if it is absent."""
    is_unaffected = (but_index < 0) | (index == but_index)
    return (
        F.when(is_unaffected, 1.0)
        .when(index < but_index, BEFORE_BUT)
        .otherwise(AFTER_BUT)
    )


def _punctuation_emphasis(line: Column) -> Column:
    def count_char(char: str) -> Column:
        return F.octet_length(line) - F.octet_length(F.replace(line, F.lit(char)))

    question_count = count_char("?")
    question_boost = (
        F.when(question_count > 3, MANY_QUESTIONS_BOOST)
        .when(question_count > 1, question_count * QUESTION_BOOST)
        .otherwise(0.0)
    )
    return (
        F.least(count_char("!"), F.lit(MOST_EXCLAMATIONS)) * EXCLAMATION_BOOST
        + question_boost
    )
