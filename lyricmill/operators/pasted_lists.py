"""Parse artist lists pasted from web pages, given as (list_id, genre, layout, pos, line) rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lyricmill.functions.names import (
    follows_rank_line,
    is_name_candidate,
    is_short_line,
    strip_rank_prefix,
)
from lyricmill.operators.grouping import concat_ordered_per_key

LAYOUTS = ("web_page", "prose", "plain", "alternating", "numbered")

# Long lists are sorted and concatenated in chunks of this many lines.
LINES_PER_CHUNK = 4096


def extract_names(lines: DataFrame) -> DataFrame:
    """Return one (list_id, pos, item_no, genre, artist) row per name, in its original spelling."""
    names = F.posexplode(_parse_line_names()).alias("item_no", "artist")
    exploded = lines.select("list_id", "pos", "genre", names)
    return exploded.select("list_id", "pos", "item_no", "genre", "artist")


def filter_unknown_layout_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that cannot be parsed because their layout is null or unsupported."""
    return lines.filter(F.col("layout").isNull() | ~F.col("layout").isin(*LAYOUTS))


def count_names(lines: DataFrame) -> DataFrame:
    """Compute the `line_count` and `name_count` of each list, including lists with no names."""
    names_per_line = F.coalesce(F.array_size(_parse_line_names()), F.lit(0))
    return lines.groupBy("list_id", "genre").agg(
        F.count("*").alias("line_count"), F.sum(names_per_line).alias("name_count")
    )


def summarize_lists(lines: DataFrame) -> DataFrame:
    """Compute `line_count`, `name_count` and comma-separated `names` per (list_id, genre, chunk).

    A chunk spans `LINES_PER_CHUNK` positions, so no task or value holds an entire long list. To
    rebuild a list, concatenate the chunks that have names in ascending order, separated by commas.
    """
    chunk = F.floor(F.col("pos") / LINES_PER_CHUNK).alias("chunk")
    names = F.posexplode_outer(_parse_line_names()).alias("item_no", "names")
    items = lines.select("list_id", "genre", chunk, "pos", names)
    counts = (
        F.count_if(F.coalesce("item_no", F.lit(0)) == 0).alias("line_count"),
        F.count("item_no").alias("name_count"),
    )
    key = ["list_id", "genre", "chunk"]
    return concat_ordered_per_key(items, key, ["pos", "item_no"], "names", ",", *counts)


def _parse_line_names() -> Column:
    """Parse a line into an array of names according to its layout, or null if it has none."""
    layout, line = F.col("layout"), F.col("line")
    is_name = (
        F.when(layout == "web_page", is_name_candidate(line))
        .when(layout == "prose", is_short_line(line))
        .when(layout == "alternating", follows_rank_line(F.col("pos")))
        .otherwise(layout == "plain")
    )
    numbered_names = F.transform(
        F.split(line, ","), lambda item: strip_rank_prefix(item)
    )
    return F.when(layout == "numbered", numbered_names).when(is_name, F.array(line))
