"""Constants and column expressions for voting records.

The models encode each record as a *pattern*: a ``bigint`` bitmask where bit ``i`` is feature ``FEATURES[i]``.
The *label* is the index of the record's party in ``PARTIES``, so republican is the positive class.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Party names, vote columns in file order, allowed vote values, and indicator suffixes for yes/no votes.
PARTIES = ("democrat", "republican")
VOTES = tuple(
    "hi wpcs aotbr pff esa rgis astb atnc mxm imm scc es srts crm dfe eaasa".split()
)
VOTE_LEVELS = ("y", "n", "?")
INDICATORS = {"y": "yes", "n": "no"}

FEATURES = tuple(f"{vote}_{suffix}" for vote in VOTES for suffix in INDICATORS.values())


def _quoted(values: Iterable[str]) -> str:
    return ", ".join(f"'{value}'" for value in values)


def has_valid_party() -> Column:
    """Check that ``party`` exactly matches one of `PARTIES`."""
    return F.expr(f"party IN ({_quoted(PARTIES)})")


def has_valid_votes() -> Column:
    """Check that every vote exactly matches one of `VOTE_LEVELS`. The result is never null."""
    return F.expr(
        " AND ".join(
            f"({vote} IS NOT NULL AND {vote} IN ({_quoted(VOTE_LEVELS)}))"
            for vote in VOTES
        )
    )


def vote_pattern() -> Column:
    """Encode the vote columns as a bitmask of 32 yes/no features."""
    case_exprs = []
    for vote in VOTES:
        whens = (
            f"WHEN '{level}' THEN {1 << FEATURES.index(f'{vote}_{suffix}')}L"
            for level, suffix in INDICATORS.items()
        )
        case_exprs.append(f"CASE {vote} {' '.join(whens)} ELSE 0L END")
    return F.expr(" | ".join(case_exprs))


def party_label() -> Column:
    """Encode ``party`` as 1 for the positive class and 0 otherwise."""
    return F.expr(f"int(party = '{PARTIES[1]}')")


def party_name(label_col: str) -> Column:
    """Decode a 0/1 label column to its party name."""
    return F.expr(f"get(array({_quoted(PARTIES)}), {label_col})")


def feature_name(index_col: str) -> Column:
    """Look up the feature name for a bit index."""
    return F.expr(f"get(array({_quoted(FEATURES)}), {index_col})")


def path_text(path: str = "path", value: str = "value") -> Column:
    """Format the features in ``path`` and their bits in ``value`` as conditions, e.g. ``hi_yes=1/es_no=0``."""
    condition_expr = f"concat(array({_quoted(FEATURES)})[i], '=', getbit({value}, i))"
    return F.expr(f"array_join(transform({path}, i -> {condition_expr}), '/')")


def condition_text(mask: str = "mask", value: str = "value") -> Column:
    """Format the features set in ``mask`` with `path_text`, in feature order."""
    return path_text(
        f"filter(sequence(0, {len(FEATURES) - 1}), j -> getbit({mask}, j) = 1)", value
    )
