"""Lookup tables built from user-supplied lexicons, requiring a single lookup per word."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from lyricmill.functions.dictionary import look_up
from lyricmill.operators.joins import (
    collect_if_small,
    compute_hot_key_salts,
    salted_join,
)

# Regular English plural suffixes mapped to their singular suffixes (Miller, 1995).
NOUN_ENDINGS = {
    "s": "",
    "ses": "s",
    "ves": "f",
    "xes": "x",
    "zes": "z",
    "ches": "ch",
    "shes": "sh",
    "men": "man",
    "ies": "y",
}

CONTRAST_WORD = "but"


class WordLookupTable:
    """A lookup table for words in array columns, built from (word, value) rows with unique words.

    A small table is broadcast to avoid shuffling the texts. A larger one is joined to each text's
    distinct words instead. Both strategies give the same result.
    """

    def __init__(self, entries: DataFrame):
        self._entries = entries
        table = collect_if_small(entries)
        sc = entries.sparkSession.sparkContext
        self._broadcast = (
            None if table is None else sc.broadcast(table.combine_chunks())
        )

    def translate(
        self,
        df: DataFrame,
        key: Sequence[str],
        words: Column,
        output_col: str,
        nested: bool = False,
        keep_unlisted: bool = False,
    ) -> DataFrame:
        """Map each word in the `words` array to its value and add the result as `output_col`.

        Args:
            key: non-null columns that uniquely identify a row.
            nested: whether `words` is an array of arrays of words.
            keep_unlisted: whether words missing from the table are kept instead of mapped to null.
        """
        if self._broadcast is None:
            return self._translate_by_join(
                df, key, words, output_col, nested, keep_unlisted
            )
        array_type = ArrayType(self._entries.schema["value"].dataType)
        result_type = ArrayType(array_type) if nested else array_type
        return df.withColumn(
            output_col, look_up(words, self._broadcast, result_type, keep_unlisted)
        )

    def _translate_by_join(
        self,
        df: DataFrame,
        key: Sequence[str],
        words: Column,
        output_col: str,
        nested: bool,
        keep_unlisted: bool,
    ) -> DataFrame:
        distinct_words = F.array_distinct(F.flatten(words) if nested else words)
        row_words = df.select(
            F.struct(*key).alias("_row"), F.explode(distinct_words).alias("word")
        )
        matched = salted_join(
            row_words,
            self._entries,
            "_row",
            compute_hot_key_salts(row_words.select("word")),
        )
        word_map = F.map_from_entries(F.collect_list(F.struct("word", "value")))
        row_maps = (
            matched.groupBy("_row")
            .agg(word_map.alias("_known"))
            .select("_row.*", "_known")
        )

        def map_word(word: Column) -> Column:
            value = F.try_element_at("_known", word)
            if not keep_unlisted:
                return value
            return F.when(F.map_contains_key("_known", word), value).otherwise(word)

        def map_words(word_array: Column) -> Column:
            return F.transform(word_array, map_word)

        translated = F.transform(words, map_words) if nested else map_words(words)
        return (
            df.join(row_maps, list(key), "left")
            .withColumn(output_col, translated)
            .drop("_known")
        )


def expand_noun_forms(nouns: DataFrame) -> DataFrame:
    """Return a (word, lemma) row for every word that lemmatizes to a noun in the lexicon.

    A word's candidate lemmas are the word itself and the nouns that list it as an irregular form
    or, if none does, the results of applying one `NOUN_ENDINGS` suffix rule. The shortest candidate
    that is a noun is chosen; ties go to the word itself, then to code-point order.

    The rules are applied in reverse, from each noun to its inflections, so that this table depends
    only on the lexicon and does not grow with the corpus.
    """
    lemma = F.col("lemma")
    word = F.col("word")
    rule = F.col("rule")
    plurals = [
        F.expr(
            f"if(endswith(lemma, '{singular}'),"
            f" concat(left(lemma, length(lemma) - {len(singular)}), '{plural}'), null)"
        )
        for plural, singular in NOUN_ENDINGS.items()
    ]
    forms_by_rule = F.create_map(
        *(F.lit("itself"), F.array(lemma)),
        *(F.lit("irregular"), F.col("irregular_forms")),
        *(F.lit("regular"), F.array(*plurals)),
    )
    forms = nouns.select("lemma", F.explode(forms_by_rule).alias("rule", "words"))
    forms = forms.select("lemma", "rule", F.explode("words").alias("word")).filter(
        word.isNotNull()
    )

    sort_key = F.struct(F.length(lemma), lemma != word, lemma)
    best_candidate = F.when(
        F.bool_or(rule == "irregular"), F.min(F.when(rule != "regular", sort_key))
    ).otherwise(F.min(sort_key))
    return forms.groupBy("word").agg(best_candidate["lemma"].alias("lemma"))


def build_lemma_table(stop_words: DataFrame, nouns: DataFrame) -> WordLookupTable:
    """Build a lookup table that maps stop words to null and inflected nouns to their lemmas."""
    distinct_stop_words = stop_words.select("word").distinct()
    inflected = expand_noun_forms(nouns).filter(F.col("word") != F.col("lemma"))
    lemmas = inflected.join(stop_words, "word", "left_anti").withColumnRenamed(
        "lemma", "value"
    )
    return WordLookupTable(
        lemmas.unionByName(distinct_stop_words, allowMissingColumns=True)
    )


def build_polarity_table(lexicon: DataFrame) -> WordLookupTable:
    """Build a lookup table of each word's sentiment attributes from (token, kind, weight) rows."""

    def max_weight(kind: str) -> Column:
        return F.max(F.when(F.col("kind") == kind, F.col("weight")))

    contrast_row = lexicon.sparkSession.range(1, numPartitions=1).select(
        F.lit(CONTRAST_WORD).alias("token")
    )
    entry = F.struct(
        max_weight("valence").alias("valence"),
        max_weight("booster").alias("boost"),
        max_weight("negator").alias("factor"),
        F.bool_or(F.col("token") == CONTRAST_WORD).alias("contrast"),
    )
    full_lexicon = lexicon.unionByName(contrast_row, allowMissingColumns=True)
    return WordLookupTable(
        full_lexicon.groupBy(F.col("token").alias("word")).agg(entry.alias("value"))
    )
