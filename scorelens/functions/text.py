"""Text rules used by cleaning and audits.

Trimming removes leading and trailing U+0020 spaces only; tabs, newlines and no-break spaces at the
ends stay. Words are the pieces between runs of ASCII whitespace, counting empty pieces at either
end, so an empty text has one word and a leading tab adds one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Space, tab, newline, carriage return, form feed and vertical tab: the characters that split words.
WHITESPACE_RUN = "[ \\t\\n\\r\\f\\x0B]+"


def strip_spaces(text: str | Column) -> Column:
    """Remove leading and trailing U+0020 spaces only."""
    c = F.col(text) if isinstance(text, str) else text
    return F.trim(c)


def word_count(text: str | Column) -> Column:
    """Number of whitespace-separated pieces of the space-trimmed text; null for a null text."""
    c = F.col(text) if isinstance(text, str) else text
    return F.when(c.isNotNull(), F.size(F.split(strip_spaces(c), WHITESPACE_RUN, -1)).cast("int"))
