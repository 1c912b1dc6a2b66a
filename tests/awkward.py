"""Small synthetic test tables with many edge cases.

Trips cluster around year boundaries and a daylight-saving gap. Timestamps fall on whole minutes,
sometimes offset by a microsecond, so many values land exactly on or right next to a boundary.
"""

import math
import random
from datetime import datetime, timedelta

from tests.support import make_zone_rows

MONTHS = [
    "2019-12",
    "2020-11",
    "2020-12",
    "2021-01",
    "2021-03",
    "2021-12",
    "2022-07",
    "2023-02",
]
LOCATIONS = [1, 1, 1, 1, 1, 1, 2, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12, 13, 99, -1, None]
INVALID_AMOUNTS = [None, math.nan, math.inf, -math.inf, 0.0, -0.0, -4.5]
FLAGS = ["Y", "y", " Y ", "N", "N", "", " ", "\tY", "yes", None]
BASES = ["B1", "b1", " B1 ", "B2", "é", "É", "", "  ", "b" * 1200, None]
BUSY_HOURS = [
    datetime(2020, 12, 31, 23),
    datetime(2021, 3, 14, 1, 30),
    datetime(1969, 12, 31, 23),
]
LARGE_ID = 2**40

ZONES = make_zone_rows(
    (1, "North", None, "x"),
    (1, "North", "Alder", "x"),
    (2, "North", "Birch", "x"),
    (2, "North", "Birch", "y"),
    (3, "North", "Cedar", None),
    (3, "South", "Cedar", "x"),
    (4, "North ", 'The "Dune", \\ east', "x"),
    (5, "North", "Élm", "x"),
    (6, "South", "Fjord", "x"),
    (7, "South", "Fjord", "x"),
    (8, "North", "Fjord", "NULL"),
    (9, "N/A", "Harbor", "x"),
    (10, "East", "nan", "x"),
    (11, "East", None, "x"),
    (12, "", "Moor", "x"),
    (13, None, "Nook", "x"),
    (13, "West", None, "x"),
    (None, "West", "Nowhere", "x"),
    (None, None, None, None),
    (LARGE_ID, "West", "Two\nlines", "x"),
)

HEADER = "LocationID,Borough,Zone,zone_note"
# Deliberately corrupted CSV lines.
MALFORMED_CSV_LINES = [
    '1,"a,b","say ""hi""", x ',
    "",
    '"2","",N/A,',
    "3,too,few",
    "4,one,too,many,fields",
    '5,"open,quote,x',
    '6,mid"quote,b,c',
    '7,"a"b,c,d',
    "NULL,a,b,c",
    "-8,a,b,c",
    "1234567890123456789,a,b,c",
    "٣,a,b,c",
    '9,"' + 'long ""' * 4000 + '","""",c',
    ",,,",
    " ",
    HEADER,
    "10,cut,off,\r",
]


def generate_tables() -> dict[str, list]:
    rng = random.Random(7)
    trips = [_generate_trip(rng) for _ in range(1200)]
    trips += [
        {**row, "source_month": rng.choice(MONTHS)} for row in rng.choices(trips, k=80)
    ]
    base_trip = next(
        row
        for row in trips
        if all(row.values()) and 0 < row["base_passenger_fare"] < 50
    )
    trips += [base_trip] * 600 + [{"source_month": "2021-03"}] * 2
    trips += [{**base_trip, "pulocationid": LARGE_ID, "source_month": "2020-11"}]
    trips += [{**base_trip, "tolls": 0.0}, {**base_trip, "tolls": -0.0}]
    trips += [
        {**base_trip, "tolls": tolls, "sales_tax": tax}
        for tolls, tax in [(None, 1.0), (1.0, None)]
    ]
    trips += [
        {"source_month": "2020-05", "pulocationid": 1, "base_passenger_fare": 0.0}
    ]
    trips += [{"source_month": "2021-06"}] * 70
    rng.shuffle(trips)
    return {
        "trips": trips,
        "trip_updates": _generate_trip_updates(rng, trips),
        "zones": rng.sample(ZONES, len(ZONES)),
        "zone_changes": [
            _generate_zone_change(rng, change_id)
            for change_id in rng.sample(range(60), 60)
        ],
        "lookup_downloads": _generate_downloads(),
        "published_files": _generate_file_listing(published=True),
        "landed_files": _generate_file_listing(published=False),
        "published_counts": _generate_batch_manifests(trips),
    }


def _generate_batch_manifests(trips: list[dict]) -> list[tuple]:
    """Generate manifests with duplicate batches, missing files, and correct, wrong or null counts."""
    manifests = []
    for batch_id, month in enumerate([*MONTHS, "2030-01"]):
        row_count = sum(row["source_month"] == month for row in trips)
        manifests += [(batch_id, month, 1, row_count)] * 2 + [
            (batch_id, month, 1, (0, 1, None)[batch_id % 3])
        ]
        manifests += [
            (batch_id, month, edition, 3) for edition in range(2, 2 + batch_id % 4)
        ]
    return manifests


def _generate_trip(rng: random.Random) -> dict:
    def sample_value(default, *edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.12 else default

    def add_random_offset(timestamp: datetime, *minutes: int) -> datetime:
        return timestamp + timedelta(
            minutes=rng.choice(minutes), microseconds=sample_value(0, 1, -1)
        )

    week = rng.choice([0, 1, 2, 3, 4, 4, 4, 6, 8, 9])
    weekly_start = datetime(2022, 8, 5, 8) + timedelta(weeks=week)
    pickup = add_random_offset(
        rng.choice([*BUSY_HOURS, weekly_start]), *range(0, 120, 5)
    )
    pickup_id = rng.choice(LOCATIONS)
    random_fares = round(rng.uniform(3, 60), 2), rng.uniform(9, 9.01)
    fare = rng.choice([7.25, 14.5, 29.0, *random_fares])
    return {
        "source_month": rng.choice(MONTHS),
        "hvfhs_license_num": sample_value("HV1", "hv1", "HV2", None),
        "dispatching_base_num": rng.choice(BASES),
        "originating_base_num": rng.choice(BASES),
        "request_datetime": sample_value(
            add_random_offset(pickup, -30, -10, -3, 0, 2), None
        ),
        "on_scene_datetime": sample_value(add_random_offset(pickup, -1), None),
        "pickup_datetime": sample_value(pickup, pickup, None),
        "dropoff_datetime": sample_value(
            add_random_offset(pickup, 5, 10, 11, 30, 65),
            add_random_offset(pickup, 0, -5, 9000),
            None,
        ),
        "pulocationid": pickup_id,
        "dolocationid": rng.choice([*LOCATIONS, 77]),
        "trip_miles": sample_value(
            rng.choice([0.4, 1, 2, 7.3, 10, 20, 50]), *INVALID_AMOUNTS
        ),
        "trip_time": sample_value(
            rng.choice([240, 300, 660, 1800, 3900]), 0, -60, 2**61, None
        ),
        "base_passenger_fare": sample_value(
            fare,
            None,
            math.nan,
            0.0,
            -0.0,
            -4.5,
            1e-3,
            1e5,
            math.inf if pickup_id == 9 else fare,
        ),
        **{
            name: sample_value(rng.choice([0.0, 1.5, 2.75]), *INVALID_AMOUNTS)
            for name in (
                "tolls",
                "sales_tax",
                "congestion_surcharge",
                "airport_fee",
                "tips",
            )
        },
        "driver_pay": sample_value(fare * 0.7, *INVALID_AMOUNTS),
        **{
            f"{service}_{step}_flag": rng.choice(FLAGS)
            for service in ("shared", "wav")
            for step in ("request", "match")
        },
    }


def _generate_trip_updates(rng: random.Random, trips: list[dict]) -> list[dict]:
    rows = []
    for month, edition in [
        ("2020-12", 3),
        ("2020-12", 2),
        ("2021-03", 1),
        ("2023-03", 1),
    ]:
        month_trips = [row for row in trips if row["source_month"] == month]
        updates = rng.choices(month_trips, k=len(month_trips)) + [
            _generate_trip(rng) for _ in range(40)
        ]
        rows += [{**row, "source_month": month, "edition": edition} for row in updates]
    # The latest edition of this month has no valid trips.
    rows += [
        {**_generate_trip(rng), "source_month": "2021-01", "edition": 2}
        for _ in range(20)
    ]
    rows += [{"source_month": "2021-01", "edition": 5}]
    return rng.sample(rows, len(rows))


def _generate_zone_change(rng: random.Random, change_id: int) -> tuple:
    timestamps = [
        hour + timedelta(minutes=minutes) for hour in BUSY_HOURS for minutes in (30, 60)
    ]
    return (
        change_id,
        rng.choice([*timestamps, None]),
        rng.choice([1, 2, 3, 6, 9, 11, 99, 500, None]),
        rng.choice(["North", "South", "Newtown", None]),
        rng.choice(["Alder", "Oak", "Pine", "N/A", None]),
        rng.choice([True, False, False, None]),
    )


def _generate_downloads() -> list[tuple]:
    responses = [
        (200, "\n".join([HEADER, *MALFORMED_CSV_LINES])),
        (
            200,
            "\r\n".join(
                [
                    '\ufeff"LocationID","Borough","Zone","zone_note"',
                    *MALFORMED_CSV_LINES,
                    "",
                ]
            ),
        ),
        (200, HEADER),
        (200, f"\n{HEADER}\n1,a,b,c"),
        (200, f"\ufeff\ufeff{HEADER}\n1,a,b,c"),
        (200, "<html>Closed for upkeep</html>"),
        (200, ""),
        (200, None),
        (206, f"{HEADER}\n1,a,b,c"),
        (None, f"{HEADER}\n1,a,b,c"),
    ]
    return [
        (download_id, BUSY_HOURS[0], *response)
        for download_id, response in enumerate(responses)
    ]


def _generate_file_listing(published: bool) -> list[tuple]:
    unlisted = object()
    sizes = {
        "fhvhv_tripdata_2020-01.parquet": (10, 10),
        "fhvhv_tripdata_2020-02.parquet": (10, 4),
        "fhvhv_tripdata_2020-03.parquet": (0, 0),
        "fhvhv_tripdata_2020-04.parquet": (None, 4),
        "fhvhv_tripdata_2020-05.parquet": (None, 0),
        "fhvhv_tripdata_2020-06.parquet": (unlisted, 4),
        "fhvhv_tripdata_2020-07.parquet": (unlisted, 0),
        "fhvhv_tripdata_2020-08.parquet": (10, unlisted),
        "fhvhv_tripdata_2020-09.parquet": (None, unlisted),
        "fhvhv_tripdata_2020-01 (1).parquet": (unlisted, 10),
        "fhvhv_tripdata_2020-01.parquet.parquet": (unlisted, 10),
        "fhvhv_tripdata_2020-10.parquet.part": (unlisted, 3),
        "fhvhv_tripdata_2020-13.parquet": (unlisted, 3),
        "fhvhv_tripdata_２０２０-11.parquet": (unlisted, 3),
        "fhvhv_tripdata_😀.parquet": (unlisted, 3),
        "fhvhv_tripdata_.parquet": (unlisted, 3),
        "FHVHV_TRIPDATA_2020-12.PARQUET": (7, 7),
        "taxi_zone_lookup.csv": (5, 6),
    }
    selected_sizes = {name: pair[0 if published else 1] for name, pair in sizes.items()}
    return [
        (name, size, BUSY_HOURS[0])
        for name, size in selected_sizes.items()
        if size is not unlisted
    ]
