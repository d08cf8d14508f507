"""Expressions for extracting and filtering song titles and deriving their file names."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from lyricmill.functions.strings import TEXT_SUFFIX, contains_any

# Song versions excluded from collection: filter status -> literal term in the title.
EXCLUDED_TERMS = {"freestyle": "Freestyle", "remix": "(Remix)", "live": "(Live)"}

NON_SONG = "non_song"
KEPT = "kept"


def title_filter_status(
    title: Column,
    lyrics: Column,
    excluded_terms: Mapping[str, str] = EXCLUDED_TERMS,
    non_song_terms: Sequence[str] = (),
) -> Column:
    """Return the reason a catalog entry is excluded, or "kept".

    An entry is a "non_song" if its title or lyrics are null, or if its title contains one of
    `non_song_terms`. Otherwise the first match in `excluded_terms` determines the status.
    Matching is literal and case-insensitive.
    """
    lowered = F.lower(title)
    has_non_song_term = contains_any(lowered, (term.lower() for term in non_song_terms))
    status = F.when(title.isNull() | lyrics.isNull() | has_non_song_term, NON_SONG)
    for reason, term in excluded_terms.items():
        status = status.when(lowered.contains(term.lower()), reason)
    return status.otherwise(KEPT)


def quoted_title(heading: Column) -> Column:
    """Extract the text between the first two double quotes on the first line, or null if none."""
    return F.nullif(F.regexp_extract(heading, r'\A[^"\n]*+"([^"\n]*+)"', 1), F.lit(""))


def song_file_name(title: Column) -> Column:
    """Return the corpus file name for a song title."""
    return F.concat(title, F.lit(TEXT_SUFFIX))
