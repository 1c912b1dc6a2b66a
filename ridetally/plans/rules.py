"""Configuration for how the report handles dirty lookup data, with four presets.

All presets give the same counts on a clean lookup. Only ``DEFAULT`` counts every valid trip
exactly once regardless of the lookup's contents.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame

from ridetally.functions.numbers import round_half_even, round_half_up
from ridetally.operators.lookup import (
    LABEL_COLUMNS,
    LOOKUP_TEXT_COLUMNS,
    PICKUP,
    get_extra_columns,
)


@dataclass(frozen=True)
class ReportRules:
    """Labelling, ranking and output options for the report.

    Attributes:
        name: Preset name used on the command line and in the reconciliation.
        required: Lookup columns that must be populated. Each id is labelled from its first such
            row. ``None`` joins the raw lookup, so a trip is counted once per combination of
            matching pickup and dropoff rows.
        tokens_are_null: Whether to treat placeholders such as ``N/A`` as null rather than labels.
        keep_unlabelled: Whether to keep unlabelled trips as a null group rather than drop them.
        rank_locations: Whether to rank location ids rather than zone names, which ids may share.
        rounding: Function that rounds the mean fare to two decimal places.
        single_file: Whether to write each table as a single data file.
        suffix: Table name suffix that avoids collisions with the output of other rules.
        further: Extra lookup columns, besides id and labels, to include when ranking locations.
    """

    name: str
    required: tuple[str, ...] | None = LABEL_COLUMNS
    tokens_are_null: bool = False
    keep_unlabelled: bool = True
    rank_locations: bool = False
    rounding: Callable[[Column], Column] = round_half_up
    single_file: bool = True
    suffix: str = ""
    further: tuple[str, ...] = ("zone_note",)

    def for_lookup(self, zones: DataFrame) -> "ReportRules":
        """Return a copy adapted to the lookup schema. Rules that required all columns still do."""
        extra_columns = get_extra_columns(zones)
        requires_all = self.further and self.required == (*LABEL_COLUMNS, *self.further)
        required = (*LABEL_COLUMNS, *extra_columns) if requires_all else self.required
        return replace(self, further=extra_columns, required=required)

    @property
    def joins_raw_lookup(self) -> bool:
        return self.required is None

    @property
    def ranking_keys(self) -> tuple[str, ...]:
        """The key columns of the ranking table."""
        if self.rank_locations:
            return PICKUP.borough, PICKUP.location, PICKUP.zone, *self.further
        return PICKUP.labels


DEFAULT = ReportRules("default")
RAW_LOOKUP = ReportRules("raw_lookup", required=None, single_file=False)
BY_LOCATION = ReportRules(
    "by_location",
    required=LOOKUP_TEXT_COLUMNS,
    tokens_are_null=True,
    keep_unlabelled=False,
    rank_locations=True,
    rounding=round_half_even,
    suffix="_by_location",
)
RAW_MATCHED = ReportRules(
    "raw_matched",
    required=None,
    tokens_are_null=True,
    keep_unlabelled=False,
    rounding=round_half_even,
    suffix="_raw_matched",
)

PRESETS = {
    rules.name: rules for rules in (DEFAULT, RAW_LOOKUP, BY_LOCATION, RAW_MATCHED)
}
