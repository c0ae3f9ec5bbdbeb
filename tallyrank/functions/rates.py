"""Binary classification metrics from the confusion matrix columns ``tp``, ``fp``, ``fn`` and ``tn``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_N = "tp + fp + fn + tn"
_SENSITIVITY = "try_divide(tp, tp + fn)"
_SPECIFICITY = "try_divide(tn, tn + fp)"

RATES = {
    "accuracy": f"try_divide(tp + tn, {_N})",
    # Multiply as doubles because products of large counts overflow a bigint.
    "kappa": "try_divide(2D * tp * tn - 2D * fp * fn, double(tp + fp) * (fp + tn) + double(tp + fn) * (fn + tn))",
    "sensitivity": _SENSITIVITY,
    "specificity": _SPECIFICITY,
    "balanced_accuracy": f"({_SENSITIVITY} + {_SPECIFICITY}) / 2",
    "ppv": "try_divide(tp, tp + fp)",
    "npv": "try_divide(tn, tn + fn)",
    "prevalence": f"try_divide(tp + fn, {_N})",
    "detection_rate": f"try_divide(tp, {_N})",
    "detection_prevalence": f"try_divide(tp + fp, {_N})",
}


def rates(*names: str) -> list[Column]:
    """Return the requested `RATES` as columns aliased by name. Undefined rates are null."""
    return [F.expr(f"{RATES[name]} AS {name}") for name in names]


def chi_square(
    observed: str, row_total: str, column_total: str, grand_total: str
) -> Column:
    """Return a cell's contribution to the chi-square independence statistic, or null if its expected count is zero."""
    expected = f"try_divide(double({row_total}) * {column_total}, {grand_total})"
    return F.expr(f"try_divide(pow({observed} - {expected}, 2), {expected})")
