"""Column expressions for parsing the tagged bibliography format."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field tags and the characters allowed in an id.
RECORD_TAG = "#*"
ID_TAG = "#index"
REFERENCE_TAG = "#%"
AUTHORS_TAG = "#@"
VENUE_TAG = "#c"
ID_CHARACTER = "[a-zA-Z0-9]"

_SPACE_AND_CONTROLS = "".join(chr(code) for code in range(ord(" ") + 1))


def records(text: Column | str) -> Column:
    """Split text on the record tag and drop empty records."""
    return F.array_remove(F.split(text, re.escape(RECORD_TAG)), "")


def title(record: Column | str) -> Column:
    """Extract the text before the first ``#``, trimming spaces and control characters."""
    return F.btrim(F.substring_index(record, "#", 1), F.lit(_SPACE_AND_CONTROLS))


def paper_id(record: Column | str) -> Column:
    """Extract the id directly after the first id tag, or null if the tag or the id is missing."""
    return F.nullif(
        F.regexp_extract(record, f"{ID_TAG}({ID_CHARACTER}*)", 1), F.lit("")
    )


def references(record: Column | str) -> Column:
    """Extract the cited ids in order of appearance, including duplicates."""
    return F.regexp_extract_all(record, F.lit(f"{REFERENCE_TAG}({ID_CHARACTER}+)"), 1)


def _tag_value(record: Column | str, tag: str) -> Column:
    return F.regexp_extract(record, f"{tag}([^#]*)", 1)


def _clean_names(names: Column) -> Column:
    return F.array_remove(
        F.transform(names, lambda name: F.btrim(name, F.lit(_SPACE_AND_CONTROLS))), ""
    )


def authors(record: Column | str) -> Column:
    """Parse the first authors field as a comma-separated list of trimmed, non-empty names."""
    return _clean_names(F.split(_tag_value(record, AUTHORS_TAG), ","))


def venues(record: Column | str) -> Column:
    """Return the trimmed name after the first venue tag as a single-element array, or an empty array if missing."""
    return _clean_names(F.array(_tag_value(record, VENUE_TAG)))


def id_tag_count(record: Column | str) -> Column:
    """Count the id tags in a record. Parsing ignores all but the first."""
    return F.regexp_count(record, F.lit(ID_TAG))


def empty_reference_count(record: Column | str) -> Column:
    """Count the reference tags that are not followed by an id."""
    return F.regexp_count(record, F.lit(f"{REFERENCE_TAG}(?!{ID_CHARACTER})"))
