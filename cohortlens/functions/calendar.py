"""Calendar months as integers.

A month index is ``12 * year + month - 1``.  The difference of two indexes
counts calendar-month boundaries, so 31 January 23:59 to 1 February 00:00 is
one month and 1 to 31 January is none.  ``months_between`` and
``timestampdiff(MONTH, ...)`` measure elapsed time instead and would give 0.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_index(ts: Column | str) -> Column:
    ts = F.col(ts) if isinstance(ts, str) else ts
    return (F.year(ts) * 12 + F.month(ts) - 1).cast("bigint")


def month_label(index: Column | str) -> Column:
    """'YYYY-MM' of a month index."""
    index = F.col(index) if isinstance(index, str) else index
    return F.format_string("%04d-%02d", F.floor(index / 12).cast("int"),
                           (F.pmod(index, F.lit(12)) + 1).cast("int"))


def month_label_of(ts: Column | str) -> Column:
    """'YYYY-MM' of a timestamp or date."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(ts, "yyyy-MM")


# Weeks start on Monday; 1970-01-05 was a Monday, so week 0 is 5-11 Jan 1970.
WEEK_ZERO = "1970-01-05"


def week_index(ts: Column | str) -> Column:
    """Whole Monday-to-Sunday weeks from week 0 to the week holding ``ts``.
    The difference of two indexes counts week boundaries crossed."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.datediff(F.to_date(ts), F.lit(WEEK_ZERO).cast("date")) / 7).cast("bigint")


def week_start(index: Column | str) -> Column:
    """The Monday opening a week index, as a date."""
    index = F.col(index) if isinstance(index, str) else index
    return F.date_add(F.lit(WEEK_ZERO).cast("date"), (index * 7).cast("int"))
