"""String normalization helpers for flags, codes and labels."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, nullif, translate, trim, when

# Strings that pandas parses as missing values in CSV files. Only exact matches count.
MISSING_VALUE_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def is_missing_value_token(text: Column) -> Column:
    return text.isin(*MISSING_VALUE_TOKENS)


def null_if_token(text: Column) -> Column:
    return when(~is_missing_value_token(text), text)


def null_if_empty(text: Column) -> Column:
    return nullif(text, lit(""))


def flag_is_set(flag: Column | str) -> Column:
    """Return true if the trimmed flag is Y or y, and false otherwise, including for null."""
    return coalesce(trim(flag).isin("Y", "y"), lit(False))


def normalize_code(code: Column | str) -> Column:
    """Trim a code and uppercase its ASCII letters. Blank codes become null."""
    return null_if_empty(
        translate(trim(code), string.ascii_lowercase, string.ascii_uppercase)
    )
