"""Word tokens of free text.

A token is what is left after every ASCII punctuation character is deleted
(so ``Don't`` gives ``dont``), the text is lower-cased (Unicode) and split on
white space.  Non-ASCII punctuation stays inside tokens.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 32 ASCII punctuation characters !"#$%&'()*+,-./:;<=>?@[\]^_`{|}~ as a
# regular-expression class (Java's \p{Punct} is exactly this set).
ASCII_PUNCTUATION_CLASS = r"\p{Punct}"

WHITESPACE = r"[ \t\n\r\f\x0B]+"


def clean_text(text: Column) -> Column:
    """Punctuation deleted and lower-cased."""
    return F.lower(F.regexp_replace(text, ASCII_PUNCTUATION_CLASS, ""))


def tokens(text: Column) -> Column:
    """array<string> of the text's tokens, in order, without empty ones."""
    return F.array_remove(F.split(clean_text(text), WHITESPACE), "")
