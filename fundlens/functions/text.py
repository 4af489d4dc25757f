"""Column builders that turn raw feed text into typed, canonical values.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Transaction type spellings accepted by the cleaner, after trimming and
# lower-casing, and the enum value each maps to.
TXN_TYPE_SYNONYMS = {
    "SIP": ["sip", "systematic"],
    "Lumpsum": ["lumpsum", "one-time"],
    "Redemption": ["redemption", "sell"],
}

# KYC spellings, after trimming and lower-casing.  Anything else is Pending.
KYC_SYNONYMS = {
    "Yes": ["verified", "yes"],
    "No": ["no"],
}

TXN_TYPES = ["SIP", "Lumpsum", "Redemption"]
KYC_VALUES = ["Yes", "No", "Pending"]

# Date layouts of the branch capture system, tried in this order.
TXN_DATE_FORMATS = ["yyyy-MM-dd", "dd-MM-yyyy"]

# A plain decimal number: optional minus sign, digits, optional fraction.
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?$"
#: A decimal number, also in scientific notation; no type suffix, no NaN, no infinity.
NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _folded(c: Column) -> Column:
    return F.lower(F.trim(c))


def normalize_txn_type(c: Column, default: str | None = "Lumpsum") -> Column:
    """Map a raw transaction type to SIP, Lumpsum or Redemption.

    Matching is on the trimmed, lower-cased text.  Unknown, empty or NULL
    values get ``default`` (``None`` keeps them NULL).
    """
    folded = _folded(c)
    out = None
    for value, spellings in TXN_TYPE_SYNONYMS.items():
        cond = folded.isin(spellings)
        out = F.when(cond, F.lit(value)) if out is None else out.when(cond, F.lit(value))
    return out.otherwise(F.lit(default))


def normalize_kyc(c: Column) -> Column:
    """Map a raw KYC status to Yes, No or Pending (the fallback)."""
    folded = _folded(c)
    out = None
    for value, spellings in KYC_SYNONYMS.items():
        cond = folded.isin(spellings)
        out = F.when(cond, F.lit(value)) if out is None else out.when(cond, F.lit(value))
    return out.otherwise(F.lit("Pending"))


# Fixed-width layouts parsed by a shape check and a cast, which is cheaper
# than a formatter that fails on every row of another layout.  Each maps a
# layout to (shape pattern, expression rebuilding ISO text from the value).
_FAST_LAYOUTS = {
    "yyyy-MM-dd": (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", lambda c: c),
    "dd-MM-yyyy": (
        r"^[0-9]{2}-[0-9]{2}-[0-9]{4}$",
        lambda c: F.concat(F.substring(c, 7, 4), F.lit("-"), F.substring(c, 4, 2), F.lit("-"), F.substring(c, 1, 2)),
    ),
}


def _parse_one(c: Column, fmt: str) -> Column:
    if fmt in _FAST_LAYOUTS:
        shape, iso = _FAST_LAYOUTS[fmt]
        return F.when(c.rlike(shape), iso(c).try_cast("date"))
    return F.try_to_date(c, fmt)


def parse_dates(c: Column, formats: list[str] = TXN_DATE_FORMATS) -> Column:
    """First layout that parses wins; impossible or unknown text gives NULL."""
    return F.coalesce(*[_parse_one(c, fmt) for fmt in formats])


def parse_plain_decimal(c: Column) -> Column:
    """Text holding a plain decimal number as a double, anything else NULL.

    'NaN', '1,000', words and empty text are rejected before the cast, so
    no NaN or infinity can slip through.
    """
    return F.when(c.rlike(PLAIN_DECIMAL), c.try_cast("double"))


def parse_number(c: Column) -> Column:
    """Text holding one number as a double, anything else NULL."""
    return F.when(c.rlike(NUMBER), c.try_cast("double"))


def parse_number_or_zero(c: Column) -> Column:
    """Reported figure text as a double; junk, NaN or NULL become 0.0."""
    return F.coalesce(parse_number(c), F.lit(0.0))
