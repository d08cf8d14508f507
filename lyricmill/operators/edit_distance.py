"""Exact nearest-match search within edit distance 2, using blocking to avoid a cross join.

Two edits leave at least two of a candidate's four quarters unchanged, so each pair of quarters (a
*half*) serves as a blocking key. This needs few keys, but a common word or a long shared prefix can
put many candidates in one block. Names in such oversized blocks are joined on more selective keys.

Two matching names become equal after deleting at most two characters from each: the first mismatch
from the left and the first from the right. A name in an oversized block therefore emits a *deletion
signature* for each way to delete up to two characters, and is joined on those. A signature covers
all remaining characters, so a common substring alone does not produce a pair.

Long names stay cheap because a first mismatch can only occur at a *branch position*, where names
with a shared prefix or suffix diverge. Candidates that differ only in the deleted characters are
equally close under that signature, so only the preferred one is kept. The comparisons per name are
thus bounded by the possible deletion positions, regardless of block size.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lyricmill.functions.arrays import array_literal
from lyricmill.operators.grouping import top_n_per_key
from lyricmill.operators.joins import apply_bloom_filter
from lyricmill.operators.partitioning import repartition_evenly
from lyricmill.scratch import materialize

MAX_EDITS = 2

# A block with more candidates than this is oversized. Below that, direct comparison costs about as
# much as generating a name's signatures, and the comparisons are not shuffled.
_CROWD = 128

# Nearly all positions this close to either end are branch positions, so they are always included.
_MARGIN = 12


def find_nearest_matches(
    names: DataFrame,
    name: str,
    candidates: DataFrame,
    candidate: str,
    tie_breakers: Sequence[Column],
) -> DataFrame:
    """Match each name to its nearest candidate within Levenshtein distance 2, if there is one.

    An edit inserts, deletes or replaces one code point.

    Args:
        names, candidates: narrow DataFrames with no column name in common.
        name, candidate: their string columns, each with unique values.
        tie_breakers: sort expressions that totally order the candidates, most preferred first.

    Returns:
        The columns of both DataFrames and the `distance`.
    """
    pairs = generate_candidate_pairs(names, name, candidates, candidate, tie_breakers)
    scored = pairs.withColumn("distance", F.levenshtein(name, candidate, MAX_EDITS))
    matches = scored.filter(F.col("distance") >= 0)
    return top_n_per_key(matches, [name], [F.asc("distance"), *tie_breakers], 1).drop(
        "rank"
    )


def generate_candidate_pairs(
    names: DataFrame,
    name: str,
    candidates: DataFrame,
    candidate: str,
    tie_breakers: Sequence[Column],
) -> DataFrame:
    """Return the pairs for `find_nearest_matches` to score, once per shared half or signature."""
    names = materialize(names, "names")
    candidates = materialize(candidates, "candidates")
    name_keys = _hash_halves(names, name, changes=[-1, 0, 1])
    candidate_keys = _hash_halves(candidates, candidate, changes=[0])
    # Most blocking keys have no match, so drop them before any names are shuffled. The filter keeps
    # all of a key's rows or none, so the sizes of the remaining blocks are exact.
    name_keys = materialize(
        apply_bloom_filter(name_keys, candidate_keys.select("half")), "asked-halves"
    )
    candidate_keys = materialize(
        apply_bloom_filter(candidate_keys, name_keys.select("half")), "offered-halves"
    )
    block_sizes = candidate_keys.groupBy("half").count()
    hot_keys = materialize(
        block_sizes.filter(F.col("count") > _CROWD).select("half"), "crowds"
    )

    def exclude_hot_keys(halves: DataFrame) -> DataFrame:
        return halves.join(hot_keys, "half", "left_anti")

    def get_hot_key_rows(halves: DataFrame) -> DataFrame:
        hot_key_rows = (
            halves.join(hot_keys, "half", "left_semi").drop("half").distinct()
        )
        return materialize(hot_key_rows, "crowd-members")

    # Both sides grow with the input, so neither is broadcast.
    block_pairs = exclude_hot_keys(name_keys).join(
        exclude_hot_keys(candidate_keys).hint("merge"), "half"
    )
    signature_pairs = _join_on_signatures(
        get_hot_key_rows(name_keys),
        name,
        get_hot_key_rows(candidate_keys),
        candidate,
        tie_breakers,
    )
    return block_pairs.drop("half").unionByName(signature_pairs)


def _hash_halves(names: DataFrame, name: str, changes: Sequence[int]) -> DataFrame:
    """Generate the blocking keys (`half`) by hashing each name with two quarters omitted.

    Args:
        changes: the allowed length differences of each omitted quarter relative to the candidate's.
    """
    # The segment between the omitted quarters is offset by `shift`. It is empty if they are adjacent.
    alignments = {
        (first, second, shift if second > first + 1 else 0, shift + change)
        for first, second in combinations(range(4), 2)
        for shift, change in product(changes, repeat=2)
    }
    alignment = F.explode(array_literal(sorted(alignments), "array<array<int>>"))
    first, second, shift, length_delta = (F.col("way")[i] for i in range(4))
    text = F.col(name)
    length = F.length(name) - length_delta

    def start_offset(quarter: Column) -> Column:
        return (length / 4 * quarter).cast("int")

    prefix = F.left(text, start_offset(first))
    middle = F.substr(
        text,
        start_offset(first + 1) + shift + 1,
        start_offset(second) - start_offset(first + 1),
    )
    suffix = F.right(text, length - start_offset(second + 1))
    blocking_key = F.xxhash64(length, first, second, prefix, middle, suffix)
    return (
        repartition_evenly(names, name)
        .withColumn("way", alignment)
        .select(*names.columns, blocking_key.alias("half"))
    )


def _join_on_signatures(
    names: DataFrame,
    name: str,
    candidates: DataFrame,
    candidate: str,
    tie_breakers: Sequence[Column],
) -> DataFrame:
    """Join materialized names to the preferred candidates for each deletion signature."""
    branch_positions = materialize(
        _find_branch_positions(names.select(name).union(candidates.select(candidate))),
        "forks",
    )
    candidate_signatures = _build_deletion_signatures(
        candidates, candidate, branch_positions
    )
    preferred = top_n_per_key(
        candidate_signatures, ["signature", "first", "second"], tie_breakers, 1
    )
    preferred = preferred.select("signature", *candidates.columns)

    name_signatures = _build_deletion_signatures(names, name, branch_positions).select(
        "signature", *names.columns
    )
    # Force a sort-merge join: signatures far outnumber names, so the optimizer underestimates the size.
    return name_signatures.join(preferred.hint("merge"), "signature").drop("signature")


def _find_branch_positions(texts: DataFrame) -> DataFrame:
    """Return the 0-based branch positions beyond the margins for each `name_id` that has any."""
    text = F.col("text")
    depth = F.col("depth")
    char = F.col("letter")
    long_texts = texts.toDF("text").filter(F.length(text) >= _MARGIN).distinct()
    bidirectional = long_texts.withColumn("backwards", F.explode(F.lit([False, True])))
    char_array = F.split(
        F.when(F.col("backwards"), F.reverse(text)).otherwise(text), ""
    )
    chars = bidirectional.select(
        _name_id(text),
        F.length(text).alias("length"),
        "backwards",
        char_array.alias("spelled"),
    )
    chars_with_sentinel = F.posexplode(F.array_append("spelled", ""))
    chars = chars.select("*", chars_with_sentinel.alias("depth", "letter"))

    # Compute a running hash of the prefix before each character.
    char_window = Window.partitionBy("name_id", "backwards").orderBy(depth)
    prefix_window = char_window.rowsBetween(Window.unboundedPreceding, -1)
    prefix_hash = F.bit_xor(F.xxhash64("backwards", depth, char)).over(prefix_window)
    prefixes = (
        chars.drop("spelled").withColumn("path", prefix_hash).filter(depth >= _MARGIN)
    )
    branch_flags = prefixes.groupBy("path").agg(
        (F.min(char) != F.max(char)).alias("is_fork")
    )

    # Two adjacent insertions can hide the branch from the right, so include the next position too.
    from_right = F.array(F.col("length") - 1 - depth)
    from_left = F.array(depth, depth + 1)
    positions = F.when(F.col("backwards"), from_right).otherwise(from_left)
    branches = prefixes.join(branch_flags.filter("is_fork"), "path", "left_semi")
    return branches.groupBy("name_id").agg(
        F.flatten(F.collect_list(positions)).alias("forks")
    )


def _build_deletion_signatures(
    names: DataFrame, name: str, branch_positions: DataFrame
) -> DataFrame:
    """Hash each name with the characters at `first` and `second` deleted; -1 means no deletion."""
    text = F.col(name)
    length = F.length(name)
    first = F.col("first")
    second = F.col("second")
    margins = F.concat(
        F.sequence(F.lit(-1), F.lit(_MARGIN)), F.sequence(length - _MARGIN, length)
    )
    positions = F.array_union(margins, F.coalesce("forks", F.array()))
    with_branches = repartition_evenly(
        names.select("*", _name_id(text)).join(branch_positions, "name_id", "left"),
        name,
    )
    deletions = (
        with_branches.withColumn(
            "places", F.filter(positions, lambda pos: pos.between(-1, length - 1))
        )
        .withColumn("second", F.explode("places"))
        .withColumn(
            "first",
            F.explode(F.filter("places", lambda pos: (pos < second) | (pos == -1))),
        )
    )
    middle = F.substr(text, first + 2, second - first - 1)
    variant = F.concat(F.left(text, first), middle, F.substr(text, second + 2))
    return deletions.select(
        *names.columns, "first", "second", F.xxhash64(variant).alias("signature")
    )


def _name_id(text: Column) -> Column:
    return F.unhex(F.md5(text)).alias("name_id")
