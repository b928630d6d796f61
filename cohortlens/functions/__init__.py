"""Column-level helpers built only from Spark's own expressions."""

from cohortlens.functions.calendar import month_index, month_label, month_label_of, week_index, week_start
from cohortlens.functions.rounding import cents, half_up_decimal, half_up_quotient, half_up_ratio, money
from cohortlens.functions.labels import DEFAULT_SEGMENT, SEGMENT_RULES, segment_label
from cohortlens.functions.hashing import uniform_from_key, weighted_label

__all__ = [
    "month_index", "month_label", "month_label_of", "week_index", "week_start",
    "cents", "half_up_decimal", "half_up_quotient", "half_up_ratio", "money",
    "DEFAULT_SEGMENT", "SEGMENT_RULES", "segment_label",
    "uniform_from_key", "weighted_label",
]
