"""Column expressions that split an email-style message into original and quoted text."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTE_PREFIX = r"^[> \t]*+"
# Matches a line such as "On Monday, Kim wrote:" directly before a quoted line, at any quote level.
_ATTRIBUTION = (
    r"(?md)^[^\n]*+(?<=\b(?:wrote|writes|schrieb|écrit|escribió) ?:)\n(?=\s*+>)"
)
_QUOTED_LINE = r"(?md)^[ \t]*+>[^\n]*+\n?"
_OTHER_TERMINATORS = "!?。！？"
_SPACES = " \t\u00a0"


def _replace_each(
    text: Column | str, substrings: Iterable[str], replacement: str
) -> Column:
    """Replace each substring in turn. A few literal replacements are much faster than one regular expression."""
    return reduce(
        lambda acc, substring: F.replace(acc, F.lit(substring), F.lit(replacement)),
        substrings,
        text,
    )


def strip_attributions(text: Column | str) -> Column:
    """Normalize line endings and remove quote attribution lines. Null becomes an empty string."""
    return F.regexp_replace(
        _replace_each(F.coalesce(text, F.lit("")), ["\r\n", "\r"], "\n"),
        _ATTRIBUTION,
        "",
    )


def strip_quoted_lines(text: Column | str) -> Column:
    """Remove quoted lines and trim leading and trailing whitespace from the result."""
    return F.btrim(F.regexp_replace(text, _QUOTED_LINE, ""), F.lit(" \t\n"))


def split_passages(text: Column | str) -> Column:
    """Join consecutive non-blank lines of equal quote level into (``level``, ``text``) structs. Level 0 is unquoted."""

    def parse_line(line: Column) -> Column:
        level = F.regexp_count(F.regexp_extract(line, _QUOTE_PREFIX, 0), F.lit(">"))
        content = F.regexp_replace(line, _QUOTE_PREFIX, "")
        return F.struct(
            F.when(content != "", level).alias("level"), content.alias("words")
        )

    def encode_line(line: Column, prev_line: Column) -> Column:
        passage_header = F.concat(F.lit("\n"), line["level"].cast("string"), F.lit(" "))
        return F.concat(
            F.when(line["level"] == prev_line["level"], " ").otherwise(passage_header),
            line["words"],
        )

    def parse_passage(passage: Column) -> Column:
        level = F.substring_index(passage, " ", 1)
        content = F.substr(passage, F.instr(passage, " ") + 1)
        return F.struct(level.cast("int").alias("level"), content.alias("text"))

    # Wrap the lines in a single-element array so they are parsed only once, despite being referenced twice.
    lines = F.array(F.transform(F.split(text, "\n"), parse_line))
    encoded = F.transform(
        lines,
        lambda arr: F.zip_with(
            arr, F.concat(F.array(F.get(arr, -1)), arr), encode_line
        ),
    )[0]
    return F.transform(
        F.array_remove(F.split(F.array_join(encoded, ""), "\n"), ""), parse_passage
    )


def normalised_sentences(passage: Column | str) -> Column:
    """Split a passage into sentences and strip case, spaces and punctuation, all of which quoting may alter.

    Matching by sentence detects quotes that include only part of a passage.
    """
    sentences = F.split(
        _replace_each(
            F.lower(_replace_each(passage, _SPACES, "")), _OTHER_TERMINATORS, "."
        ),
        r"\.",
    )
    stripped = F.transform(
        sentences, lambda sentence: F.regexp_replace(sentence, r"\p{P}", "")
    )
    return F.array_remove(stripped, "")
