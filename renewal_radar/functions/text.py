"""Text helpers for chat messages and display labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 18 characters that Markdown chat messages need escaped, in this order:
# _ * [ ] ( ) ~ ` > # + - = | { } . !
MARKDOWN_SPECIALS = "_*[]()~`>#+-=|{}.!"
_MARKDOWN_CLASS = "([" + "".join("\\" + ch for ch in MARKDOWN_SPECIALS) + "])"


def escape_markdown(text: Column) -> Column:
    """Put a backslash before each Markdown special character; NULL becomes ''.

    A backslash already in the text is left alone, as is every other character.
    """
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), _MARKDOWN_CLASS, "\\\\$1")


def prefix_chars(text: Column, n: int) -> Column:
    """The first ``n`` characters (code points); NULL stays NULL."""
    return F.substring(text, 1, n)
