"""Broadcast dictionary lookup for arrays of words.

Spark scans a map column linearly, and a join would have to explode each text and shuffle to
reassemble it. One Arrow hash lookup per batch avoids both.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def look_up(
    words: Column,
    dictionary: Broadcast,
    result_type: DataType | str,
    keep_unmatched: bool = False,
) -> Column:
    """Map each word in an array, or in an array of arrays, to its dictionary value.

    Args:
        words: the words to look up.
        dictionary: a broadcast Arrow table with the columns `word` and `value`.
        result_type: the type of `words`, with the value type in place of string.
        keep_unmatched: return words missing from the dictionary unchanged instead of as null.
    """

    def look_up_batch(batch: pa.Array) -> pa.Array:
        if pa.types.is_nested(batch.type):
            lengths = batch.value_lengths().fill_null(0)
            offsets = pa.concat_arrays(
                [pa.array([0], lengths.type), pc.cumulative_sum(lengths)]
            )
            values = look_up_batch(batch.flatten())
            return pa.ListArray.from_arrays(offsets, values, mask=batch.is_null())
        entries = dictionary.value
        indices = pc.index_in(batch, value_set=entries["word"].combine_chunks())
        values = entries["value"].combine_chunks().take(indices)
        return (
            pc.if_else(indices.is_valid(), values, batch) if keep_unmatched else values
        )

    return F.arrow_udf(look_up_batch, result_type)(words)
