"""Line-by-line validation of saved HTTP responses from lookup downloads.

Spark's CSV reader tolerates malformed input such as unclosed quotes or missing fields. To detect
those lines, this module matches each one against a strict CSV grammar instead.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    exists,
    isnotnull,
    isnull,
    lit,
    posexplode,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    when,
)

from ridetally.functions.text import is_missing_value_token, null_if_empty
from ridetally.operators.lookup import LOOKUP_TEXT_COLUMNS
from ridetally.sources import filesystem
from ridetally.sources.sinks import write_table
from ridetally.sources.zones import LOOKUP_HEADER

_LINE_END = r"\r?\n"
# A field is either fully quoted, with embedded quotes doubled, or contains no quotes. Possessive
# quantifiers prevent a stack overflow on long fields.
_FIELD = r'("(?:[^"]++|"")*+"|[^",]*+)'
_RECORD = r"\A" + ",".join([_FIELD] * len(LOOKUP_HEADER)) + r"\z"
_LOCATION_ID = r"\A[0-9]{1,18}\z"


def validate_downloads(downloads: DataFrame, folder: str) -> DataFrame:
    """Write rejected downloads and parsed lookup lines to ``folder``, and return the lines."""
    write_table(
        refused_downloads(downloads),
        filesystem.join(folder, "refused_downloads.parquet"),
    )
    return write_table(
        parse_downloads(downloads), filesystem.join(folder, "lookup_lines.parquet")
    )


def refused_downloads(downloads: DataFrame) -> DataFrame:
    """Return the downloads that are not valid lookup files, with the rejection ``reason``."""
    with_reason = downloads.withColumn("reason", _rejection_reason()).drop("body")
    return with_reason.filter(isnotnull("reason"))


def parse_downloads(downloads: DataFrame) -> DataFrame:
    """Parse each non-empty data line of the accepted downloads into a typed row.

    Lines that are not ``well_formed`` have null fields. Missing-value tokens are preserved as
    strings and flagged by ``has_token``.
    """
    lines = (
        downloads.filter(_rejection_reason().isNull())
        .select(
            "download_id", posexplode(split("body", _LINE_END)).alias("index", "line")
        )
        .filter("index > 0 AND line != ''")
    )
    groups = range(1, len(LOOKUP_HEADER) + 1)
    unquoted = array(
        *(_unquote(regexp_extract("line", _RECORD, group)) for group in groups)
    )
    fields = col("fields")
    has_token = coalesce(exists(fields, is_missing_value_token), lit(False))
    return lines.withColumn("fields", unquoted).select(
        "download_id",
        (col("index") + 1).cast("long").alias("line_no"),
        col("line").rlike(_RECORD).alias("well_formed"),
        when(fields[0].rlike(_LOCATION_ID), fields[0]).cast("long").alias("locationid"),
        *(
            fields[index].alias(name)
            for index, name in enumerate(LOOKUP_TEXT_COLUMNS, start=1)
        ),
        has_token.alias("has_token"),
    )


def _rejection_reason() -> Column:
    """Return a download's rejection reason, or null if it is accepted.

    The CSV header is checked because error pages can also be served with HTTP 200.
    """
    first_line = split("body", _LINE_END, 2)[0]
    header = regexp_replace(first_line, r'\A\x{FEFF}|"', "")
    return (
        when(isnull("http_status"), "no_answer")
        .when(col("http_status") != 200, "bad_status")
        .when(null_if_empty(col("body")).isNull(), "empty_body")
        .when(header != ",".join(LOOKUP_HEADER), "wrong_header")
    )


def _unquote(field: Column) -> Column:
    unquoted = regexp_replace(field, r'\A"|"\z', "")
    return null_if_empty(replace(unquoted, lit('""'), lit('"')))
