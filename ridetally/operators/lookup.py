"""Clean the zone lookup and use it to label location ids."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from ridetally.functions.text import null_if_token
from ridetally.operators.cleaning import drop_incomplete_rows, valid_trips
from ridetally.operators.joins import broadcast_if_small
from ridetally.schemas import DROPOFF_ID, PICKUP_ID, STRING, TRIPS_SCHEMA, schema_of

LABEL_COLUMNS = ("borough", "zone_name")
LOOKUP_TEXT_COLUMNS = (*LABEL_COLUMNS, "zone_note")


class LocationRole(NamedTuple):
    """Column names for the location id, borough and zone of a pickup or dropoff."""

    location: str
    borough: str
    zone: str

    @property
    def labels(self) -> tuple[str, str]:
        return self.borough, self.zone


PICKUP = LocationRole(PICKUP_ID, "pickup_borough", "pickup_zone")
DROPOFF = LocationRole(DROPOFF_ID, "dropoff_borough", "dropoff_zone")

TRIP_LABEL_COLUMNS = (*PICKUP.labels, *DROPOFF.labels)
ENRICHED_TRIPS_SCHEMA = schema_of(
    TRIPS_SCHEMA, **dict.fromkeys(TRIP_LABEL_COLUMNS, STRING)
)


def get_extra_columns(zones: DataFrame) -> tuple[str, ...]:
    """Return the lookup's attribute columns other than the two labels, such as ``zone_note``."""
    return tuple(
        name
        for name in zones.columns
        if name not in ("line_no", "locationid", *LABEL_COLUMNS)
    )


def nullify_missing_tokens(zones: DataFrame) -> DataFrame:
    """Replace ``N/A``, ``NULL`` and other missing-value tokens with null."""
    text_cols = (*LABEL_COLUMNS, *get_extra_columns(zones))
    return zones.withColumns({name: null_if_token(col(name)) for name in text_cols})


def clean_lookup(
    zones: DataFrame, required_cols: Sequence[str] = LABEL_COLUMNS
) -> DataFrame:
    """Deduplicate by location id, keeping the first line with all ``required_cols`` populated."""
    first_row = F.min(struct("line_no", *LABEL_COLUMNS, *get_extra_columns(zones)))
    return (
        drop_incomplete_rows(zones, ["locationid", *required_cols])
        .groupBy("locationid")
        .agg(first_row.alias("line"))
        .select("locationid", "line.*")
    )


def alias_for_role(
    lookup: DataFrame, role: LocationRole, extra: Sequence[str] = ()
) -> DataFrame:
    """Select the lookup's id and labels, renamed for ``role``, plus any ``extra`` columns."""
    return lookup.select("locationid", *LABEL_COLUMNS, *extra).toDF(*role, *extra)


def add_labels(
    df: DataFrame, lookup: DataFrame, *roles: LocationRole, extra: Sequence[str] = ()
) -> DataFrame:
    """Add borough and zone for each role. Unmatched ids get null labels.

    The lookup is not deduplicated, so duplicate ids in it cause join fan-out.
    """
    lookup = broadcast_if_small(lookup)
    for role in roles:
        df = df.join(alias_for_role(lookup, role, extra), role.location, "left")
    return df


def with_pickup_labels(df: DataFrame, zones: DataFrame) -> DataFrame:
    """Add the pickup labels from the cleaned lookup without dropping or duplicating rows."""
    return add_labels(df, clean_lookup(zones), PICKUP)


def enrich_trips(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return valid trips with all their columns plus the pickup and dropoff borough and zone."""
    labelled_trips = add_labels(
        valid_trips(trips), clean_lookup(zones), PICKUP, DROPOFF
    )
    return labelled_trips.select(*trips.columns, *TRIP_LABEL_COLUMNS)
