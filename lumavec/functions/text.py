"""String expressions for matching names and formatting search hits."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from lumavec.functions.binding import ColumnOrName, as_column

# Snippet length and line format for displaying search hits.
SNIPPET_LENGTH = 32
HIT_LINE_FORMAT = "id: %s  title: %s text: '%s' score: %.3f"


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged.

    Unlike Spark's ``lower``, it doesn't spend seconds loading Unicode tables on first use.
    """
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def snippet(text: ColumnOrName, max_length: int = SNIPPET_LENGTH) -> Column:
    """Truncate text to ``max_length`` characters, appending an ellipsis if it was truncated."""
    truncated = F.concat(F.substring(text, 1, max_length), F.lit("..."))
    return F.when(F.length(text) > max_length, truncated).otherwise(as_column(text))


def format_hit_line(
    key: ColumnOrName, title: ColumnOrName, text: ColumnOrName, score: ColumnOrName
) -> Column:
    """Format a text search hit as a human-readable line. A null title is shown as ``None``."""
    return F.format_string(
        HIT_LINE_FORMAT, key, F.coalesce(title, F.lit("None")), snippet(text), score
    )
