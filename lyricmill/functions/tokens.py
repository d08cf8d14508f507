"""Word tokenization following the Penn Treebank conventions (Marcus et al., 1993)."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from lyricmill.functions.strings import SPACE

# Punctuation that always ends a word.
SEPARATORS = ';@#$%&?!*()[]{}<>"`«»“”„‘’'

# Suffixes that are stripped from a word: "can't" becomes "ca".
CLITICS = ("n't", "'s", "'m", "'d", "'ll", "'re", "'ve", "'")

# Two words written as one. They are split after the third letter: "gonna" becomes "gon", "na".
FUSED_WORDS = ("cannot", "gimme", "gonna", "gotta", "lemme", "wanna")

# A comma or colon before a digit is part of a number, such as 1,000 or 4:30.
_DELIMITER = rf"[{SPACE}{re.escape(SEPARATORS)}]|[,:](?![0-9])"
# \G matches the start of the text or the end of the first half of a fused word. Hyphens are
# paired from the left, so an unpaired one stays attached to the following word.
_TOKEN_PREFIX = rf"(?: |\G|{_DELIMITER}|(?<!-)(?:--)++|\.\.)"
_TOKEN_SUFFIX = rf"(?: |(?:{'|'.join(CLITICS)})?(?:\.?(?:{_DELIMITER}|--|\z)|\.\.))"
_FUSED_INITIALS = "".join(sorted({word[0] for word in FUSED_WORDS}))
_FUSED_FIRST_HALF = (
    rf"(?=[{_FUSED_INITIALS}])(?=(?:{'|'.join(FUSED_WORDS)}){_TOKEN_SUFFIX})..."
)
_TOKEN = rf"{_TOKEN_PREFIX}({_FUSED_FIRST_HALF}|[\p{{L}}\p{{N}}]+(?={_TOKEN_SUFFIX}))"


def tokenize(text: Column) -> Column:
    """Extract the lowercase alphanumeric tokens of a text in order, in a single regex pass.

    Tokens end at whitespace, separators, "--" and "..". One trailing period and one clitic are
    stripped. Tokens that still contain non-alphanumeric characters, such as "rock-n-roll" or
    "3.5", are dropped entirely.
    """
    return F.regexp_extract_all(F.lower(text), F.lit(_TOKEN), 1)
