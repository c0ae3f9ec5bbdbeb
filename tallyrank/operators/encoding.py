"""Parse vote file lines and encode categorical columns as indicators, level codes and pattern counts."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrank.functions.votes import (
    INDICATORS,
    PARTIES,
    VOTE_LEVELS,
    VOTES,
    has_valid_party,
    has_valid_votes,
    party_label,
    vote_pattern,
)
from tallyrank.operators.joins import Lookup
from tallyrank.operators.numbering import number_rows

# Vote file fields in column order, mapped to their allowed values.
VOTE_FILE_FIELDS = {"party": PARTIES, **{vote: VOTE_LEVELS for vote in VOTES}}
VOTE_COUNT_COLUMNS = dict(zip(("n_yes", "n_no", "n_unknown"), VOTE_LEVELS, strict=True))


def _field_regex(values: Sequence[str]) -> str:
    alternation = "|".join(re.escape(value) for value in values)
    return f'(?:{alternation}|"(?:{alternation})")'


_VALID_LINE = (
    r"\A"
    + ",".join(_field_regex(values) for values in VOTE_FILE_FIELDS.values())
    + r"\r?\z"
)


def has_text() -> Column:
    """Return whether ``line_text`` is non-empty, ignoring the line ending."""
    return ~F.col("line_text").isin("", "\r")


def is_valid_line() -> Column:
    """Return whether ``line_text`` consists of a valid party and a valid value for every vote."""
    return F.col("line_text").rlike(_VALID_LINE)


def line_fields() -> Column:
    """Split ``line_text`` on every comma, stripping a trailing carriage return and each field's enclosing quotes."""
    raw_fields = F.split(F.regexp_replace("line_text", r"\r\z", ""), ",")
    return F.transform(
        raw_fields, lambda field: F.regexp_replace(field, r'(?s)\A"(.*)"\z', "$1")
    )


def parse_valid_lines(lines: DataFrame) -> DataFrame:
    """Filter to valid lines and replace ``line_text`` with the parsed party and vote columns.

    A field may be enclosed in double quotes and a line may end in a carriage return. Nothing else
    is trimmed or case-folded.
    """
    fields = F.split(F.translate("line_text", '"\r', ""), ",")
    valid_lines = lines.where(is_valid_line()).withColumn("fields", fields)
    field_exprs = (
        f"fields[{position}] AS {name}"
        for position, name in enumerate(VOTE_FILE_FIELDS)
    )
    return valid_lines.selectExpr("*", *field_exprs).drop("line_text", "fields")


def find_invalid_lines(lines: DataFrame) -> DataFrame:
    """Return non-empty invalid lines, each with the type (``fault``) and position of its first validation error."""
    invalid_lines = lines.where(has_text() & ~is_valid_line()).withColumn(
        "fields", line_fields()
    )
    valid_flags = F.transform(
        "fields",
        lambda field, i: F.when(i == 0, field.isin(*PARTIES)).otherwise(
            field.isin(*VOTE_LEVELS)
        ),
    )
    field_no = F.when(
        F.size("fields") == len(VOTE_FILE_FIELDS),
        F.array_position(valid_flags, False).cast("int"),
    )
    return invalid_lines.withColumn("field_no", field_no).selectExpr(
        *lines.columns,
        "size(fields) AS n_fields",
        "CASE WHEN field_no IS NULL THEN 'field_count' WHEN field_no = 1 THEN 'party' ELSE 'vote' END AS fault",
        "field_no",
        "try_element_at(fields, field_no) AS bad_value",
    )


def dummy_code(
    df: DataFrame, columns: Sequence[str], levels: Mapping[str, str] = INDICATORS
) -> DataFrame:
    """Replace each column with one 0/1 indicator per level. Unlisted values encode as zeros, and nulls stay null."""
    literals = {
        suffix: level.replace("\\", "\\\\").replace("'", "\\'")
        for level, suffix in levels.items()
    }
    passthrough_cols = (f"`{name}`" for name in df.columns if name not in columns)
    dummy_cols = (
        f"int(`{name}` = '{text}') AS `{name}_{suffix}`"
        for name in columns
        for suffix, text in literals.items()
    )
    return df.selectExpr(*passthrough_cols, *dummy_cols)


def select_features(df: DataFrame, label_col: str, columns: Sequence[str]) -> DataFrame:
    """Select ``row_id`` and the label, and assemble ``columns`` into a ``features`` array."""
    return df.select("row_id", label_col, F.array(*columns).alias("features"))


def factor_levels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's distinct non-null values as ``(column, level, code)``, coded from 1 in code point order."""
    values = (
        df.unpivot([], list(columns), "column", "level")
        .where("level IS NOT NULL")
        .distinct()
    )
    return number_rows(values, ["level"], ["column"]).selectExpr(
        "column", "level", "int(row_no) AS code"
    )


def encode_factors(
    df: DataFrame, levels: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Replace each column with ``<column>_code`` from a `factor_levels` table. Unknown values map to null.

    ``df`` is shuffled only for columns with too many levels to broadcast.
    """
    lookup, encoded = Lookup.of(levels), df
    for name in columns:
        codes = lookup.rows.where(f"column = '{name}'").selectExpr(
            f"level AS `{name}`", f"code AS `{name}_code`"
        )
        if lookup.is_small:
            encoded = lookup.bounding(codes).join_to(encoded, [name], "left")
        else:
            encoded = Lookup.of(codes).join_to(
                encoded, [name], "left", key_counts=df.groupBy(name).count()
            )
    return encoded.select(
        *(name for name in df.columns if name not in columns),
        *(f"{name}_code" for name in columns),
    )


def filter_valid_records(records: DataFrame) -> DataFrame:
    """Return the records usable for training: those with a valid party and valid votes."""
    return records.where(has_valid_party() & has_valid_votes())


def labelled_patterns(
    records: DataFrame, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Project valid records to ``row_id``, any ``passthrough_cols``, ``label`` and ``pattern``."""
    columns = (party_label().alias("label"), vote_pattern().alias("pattern"))
    return filter_valid_records(records).select("row_id", *passthrough_cols, *columns)


def sheet_patterns(sheets: DataFrame) -> DataFrame:
    """Return the distinct ``(sheet_id, pattern)`` pairs of valid vote sheets."""
    return (
        sheets.where(has_valid_votes())
        .select("sheet_id", vote_pattern().alias("pattern"))
        .distinct()
    )


def pattern_counts(
    df: DataFrame, by: Sequence[str] = (), **aggregates: str
) -> DataFrame:
    """Count ``negatives`` and ``positives`` per distinct pattern, along with any extra SQL ``aggregates``.

    These counts are sufficient statistics for the classifiers. Sixteen votes have at most 3^16
    patterns, so training cost is bounded regardless of the number of records.
    """
    aggregates = {
        "negatives": "sum(1 - label)",
        "positives": "sum(label)",
        **aggregates,
    }
    return df.groupBy(*by, "pattern").agg(
        *(F.expr(f"{sql} AS {name}") for name, sql in aggregates.items())
    )


def count_votes(records: DataFrame) -> DataFrame:
    """Count yes, no and unknown votes per party and ``vote_name``."""
    votes = records.unpivot("party", list(VOTES), "vote_name", "level")
    counts = (
        F.expr(f"count_if(level = '{level}') AS {name}")
        for name, level in VOTE_COUNT_COLUMNS.items()
    )
    return votes.groupBy("party", "vote_name").agg(*counts)
