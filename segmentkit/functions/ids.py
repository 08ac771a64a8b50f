"""Customer id handling: missing-value tokens and the canonical id text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts that an export writes for a missing customer id (compared after trimming,
# exact case): the usual spreadsheet and dataframe missing-value markers.
MISSING_ID_TOKENS = ("NA", "N/A", "NaN", "nan", "NULL", "null", "None", "<NA>")

# Exact decimal type used to read an id such as "17850.0" before truncation.
_ID_DECIMAL = "decimal(38,12)"

# Whole numbers as most exports write them; their digits are the canonical id as they stand.
_PLAIN_ID = r"^[1-9][0-9]{0,17}(\.0{1,12})?$"


def strip_whitespace(col: Column) -> Column:
    """Trim every kind of leading and trailing white space (not only blanks)."""
    return F.btrim(col, F.lit(" \t\n\r\v\f"))


def id_is_missing(col: Column) -> Column:
    """True when a raw id is null, blank or one of the missing-value tokens."""
    trimmed = strip_whitespace(col)
    return col.isNull() | (trimmed == "") | trimmed.isin(*MISSING_ID_TOKENS)


def canonical_customer_id(col: Column) -> Column:
    """Canonical id text: the number truncated to a whole number, plain digits.

    "17850.0", "17850" and " 17850.00 " all give "17850"; missing ids give null.
    Text that is neither missing nor a number fails the job, whatever the
    session's ANSI setting. Plain whole numbers are cut from the text, which is much faster than decimals.
    """
    trimmed = strip_whitespace(col)
    number = trimmed.try_cast(_ID_DECIMAL)
    whole = F.when(number >= 0, F.floor(number)).otherwise(F.ceil(number))
    return (
        F.when(col.rlike(_PLAIN_ID), F.substring_index(col, ".", 1))
        .when(id_is_missing(col), F.lit(None).cast("string"))
        .when(number.isNull(), F.raise_error(F.concat(F.lit("customer id is not a number: "), col)).cast("string"))
        .otherwise(whole.cast("decimal(38,0)").cast("string"))
    )
