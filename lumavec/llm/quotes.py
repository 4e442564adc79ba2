"""Column expressions for parsing quoted text in messages.

A line's quote level is the number of leading ``>`` markers. Level 0 is the author's own text.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lumavec.functions.binding import let

_QUOTE_PREFIX = r"^(?: {0,3}>[> \t]*+)?"
_QUOTED_LINE = r"(?md)^ {0,3}>.*+\n?"
# Matches a line that introduces a quote, e.g. "On Monday, someone wrote:". The verb lookbehind only runs at a colon.
_ATTRIBUTION = r"(?md)^.*:(?<=\b(?:wrote|writes|said|schrieb|a écrit|escribió) ?:)[ \t\r]*+\n(?=\s*+>)"
# Matches any word separator other than a single space.
_IRREGULAR_SEPARATOR = r"[^\p{L}\p{N}](?:[^\p{L}\p{N}]++|(?<! ))"
_SENTENCE_END = r"[.!?。](?:\s|$)|\n\s*\n"
_CODE_FENCE = r"(?md)^```"


def strip_quotes(text: Column) -> Column:
    """Remove quoted lines and their attributions. Fenced code and messages without quotes are left unchanged."""

    def strip_outside_code(part: Column, index: Column) -> Column:
        stripped = F.regexp_replace(
            F.regexp_replace(part, _ATTRIBUTION, ""), _QUOTED_LINE, ""
        )
        return F.when(index % 2 == 0, stripped).otherwise(part)

    unquoted_text = F.array_join(
        F.transform(F.split(text, _CODE_FENCE), strip_outside_code), "```"
    )
    trimmed = let(
        unquoted_text,
        lambda value: F.when(value == text, text).otherwise(
            F.btrim(value, F.lit(" \t\r\n"))
        ),
    )
    return F.when(text.contains(">"), trimmed).otherwise(text)


def passages(text: Column) -> Column:
    """Return the quote ``level``, ``hash`` and ``length`` of each distinct passage outside fenced code.

    Each quote level is split into both lines and sentences, so partial and re-wrapped quotes
    still match the original. Case, punctuation and whitespace are normalised before hashing.
    """
    prose = F.array_join(
        F.filter(F.split(text, _CODE_FENCE), lambda _, index: index % 2 == 0), "\n"
    )
    prose = F.when(
        text.contains(">"), F.regexp_replace(prose, _ATTRIBUTION, "")
    ).otherwise(prose)

    def parse_line(line: Column) -> Column:
        level = F.regexp_count(F.regexp_extract(line, _QUOTE_PREFIX, 0), F.lit(">"))
        return F.struct(
            level.alias("level"),
            F.regexp_replace(line, _QUOTE_PREFIX, "").alias("body"),
        )

    def extract_all_levels(lines: Column) -> Column:
        return F.flatten(
            F.transform(
                F.array_distinct(lines["level"]),
                lambda level: _extract_passages_at_level(lines, level),
            )
        )

    return let(F.transform(F.split(prose, "\n"), parse_line), extract_all_levels)


def _extract_passages_at_level(lines: Column, level: Column) -> Column:
    # Lines at other quote levels become blank lines, so they act as sentence boundaries.
    text = F.array_join(
        F.transform(lines, lambda line: F.when(line["level"] == level, line["body"])),
        "\n",
        "",
    )
    segments = let(
        F.lower(text),
        lambda value: F.array_union(
            F.split(value, "\n"), F.split(value, _SENTENCE_END)
        ),
    )
    normalised = F.transform(
        segments,
        lambda segment: F.trim(F.regexp_replace(segment, _IRREGULAR_SEPARATOR, " ")),
    )

    def to_passage_struct(passage: Column) -> Column:
        return F.struct(
            level.alias("level"),
            F.xxhash64(passage).alias("hash"),
            F.length(passage).alias("length"),
        )

    return F.transform(
        F.array_remove(F.array_distinct(normalised), ""), to_passage_struct
    )
