"""Column expressions shared by the reports.

All are built-in Spark expressions (they stay inside whole-stage codegen),
except ``nfc`` which needs Python's Unicode tables and runs as an
Arrow-batched pandas UDF.
"""

from __future__ import annotations

import datetime as dt
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Order statuses of the shop, in their canonical spelling.
KNOWN_STATUSES = ("COMPLETE", "PENDING_PAYMENT", "PROCESSING", "PENDING", "CLOSED",
                  "ON_HOLD", "SUSPECTED_FRAUD", "CANCELED", "PAYMENT_REVIEW")
COMPLETE = "COMPLETE"
PENDING = "PENDING"

# Tokens that CSV readers in the pandas tradition take for a missing value
# (an empty field is missing too).
PANDAS_NULL_TOKENS = ("", "NA", "N/A", "n/a", "#N/A", "#N/A N/A", "#NA", "<NA>", "NULL",
                      "null", "None", "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND",
                      "1.#QNAN", "-1.#QNAN")

# White space in the Unicode sense (no-break and ideographic spaces included).
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_name(fname: str | Column = "customer_fname",
              lname: str | Column = "customer_lname") -> Column:
    """First name, one space, last name, as stored; null when either part is null."""
    return F.concat(col(fname), F.lit(" "), col(lname))


def status_is(status: str, c: str | Column = "order_status") -> Column:
    """Exact, case- and space-sensitive status match."""
    return col(c) == F.lit(status)


def day_of_week(c: str | Column = "order_date") -> Column:
    """Weekday number, Monday 0 to Sunday 6."""
    return F.weekday(col(c))


def calendar_day(c: str | Column = "order_date") -> Column:
    return F.to_date(col(c))


def month_text(c: str | Column = "order_date") -> Column:
    """The month of a timestamp as ``YYYY-MM``; null for null."""
    return F.date_format(col(c), "yyyy-MM")


def strip_space(c: str | Column) -> Column:
    """Remove leading and trailing white space (not only the space character)."""
    return F.regexp_replace(col(c), _EDGE_SPACE, "")


def canonical_status(c: str | Column = "order_status") -> Column:
    return F.upper(strip_space(c))


def parsed_rating(c: str | Column = "rating") -> Column:
    """Star rating 1-5 from review text: ``'4'`` or ``'4.0'`` after trimming; else null."""
    text = strip_space(c)
    return F.when(text.rlike(r"^[1-5](\.0)?$"), F.substring(text, 1, 1).cast("int"))


def micros_between(start: str | Column, end: str | Column) -> Column:
    """Microseconds from ``start`` to ``end`` (``timestamp_ntz``: no time zone applies)."""
    return F.timestamp_diff("MICROSECOND", col(start), col(end))


def whole_seconds_between(start: str | Column, end: str | Column) -> Column:
    """Whole seconds from ``start`` to ``end``, rounded down."""
    return F.floor(micros_between(start, end) / F.lit(1_000_000)).cast("bigint")


def whole_days_between(start: str | Column, end: str | Column) -> Column:
    """Whole days from ``start`` to ``end``, rounded down."""
    return F.floor(micros_between(start, end) / F.lit(86_400_000_000)).cast("int")


def ntz(value: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal with exactly this wall-clock value."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def null_tokens_to_null(c: str | Column, tokens: tuple[str, ...] = PANDAS_NULL_TOKENS) -> Column:
    """Text equal to one of ``tokens`` becomes null; other text is kept."""
    c = col(c)
    return F.when(~c.isin(list(tokens)), c)


@F.pandas_udf(T.StringType())
def nfc(values: pd.Series) -> pd.Series:
    """Unicode canonical composition (NFC) of each string."""
    return values.map(lambda s: unicodedata.normalize("NFC", s) if isinstance(s, str) else s)


def normalised_name_part(c: str | Column) -> Column:
    """NFC, trimmed, inner white space collapsed to one space, lower-cased."""
    return F.lower(F.regexp_replace(strip_space(nfc(col(c))), r"(?U)\s+", " "))
