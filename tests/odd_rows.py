"""Edge-case rows for the source tables. All data, including the corrupted text, is synthetic."""

from __future__ import annotations

import json
from datetime import date, datetime
from math import inf, nan

from tests.builders import make_line_rows, reissued_trip, trip

_CODES = (
    0,
    6,
    1.9,
    -0.5,
    None,
    nan,
    inf,
    2147483647.9,
    2147483648.0,
    -2147483648.9,
    -3e9,
)
_AMOUNTS = (0.125, -0.125, 0.0, None, nan, -inf, 1e9, 1e9 + 1, 1000.0, 1000.01)
_DURATIONS = (None, -5, 0, 59.9, 60, 3600, 10_800.9, 10_801, 86_400.5)

TRIPS = [
    *[trip()] * 3,
    trip(file=(2019, 2)),
    trip(file=(2020, 11)),
    trip(fare_amount=-10.0, tip_amount=-2.0, total_amount=-12.0),
    trip(airport_fee=1.25, ehail_fee=1.5),
    *(trip(store_and_fwd_flag=flag) for flag in ("n", " N", "", None)),
    *(
        trip(payment_type=c, passenger_count=c, ratecodeid=c, trip_type=c)
        for c in _CODES
    ),
    *(
        trip("2020-02-29 23:59:59", fare_amount=a, tip_amount=a, total_amount=a)
        for a in _AMOUNTS
    ),
    trip(
        "2020-02-29 23:59:59",
        fare_amount=nan,
        tip_amount=nan,
        total_amount=nan,
        file=(2020, 3),
    ),
    *(
        trip("2020-12-03 08:00", trip_distance=miles)
        for miles in (0.0, 100.0, 100.5, nan, None)
    ),
    # Pickup times that are null, on year or span boundaries, or from misconfigured clocks.
    *[trip(None)] * 2,
    trip(None, file=(2020, 10), route=(None, None), vendorid=None),
    trip("2018-12-31 23:59:59.999999", file=(2019, 1)),
    trip("2019-01-01 00:00"),
    trip("2019-01-01 02:59:59"),
    trip("2020-12-31 23:59:59.999999"),
    trip("2021-01-01 00:00", file=(2020, 12)),
    trip("2002-12-31 12:00", file=(2020, 5)),
    trip("2087-10-21 12:00", file=(2019, 3)),
    # DST transitions: nonexistent or ambiguous local times in the test session's time zone.
    trip("2019-03-10 02:30"),
    trip("2019-03-10 01:30", 3600),
    trip("2019-11-03 00:30", 7200),
    trip("2019-11-02 12:00", 86_400),
    # Boundary durations, and trips that start exactly when another ends, including at midnight.
    *(trip("2019-07-04 23:00", seconds) for seconds in _DURATIONS),
    trip("2019-07-05 00:00"),
    trip("2019-07-05 00:10"),
    *(
        trip("2020-06-01 05:00", route=route)
        for route in ((None, 2), (2, None), (99, 3), (4, 4))
    ),
    # Source files with out-of-range periods.
    trip("2019-05-05 05:00", file=(2018, 12)),
    trip("2019-12-05 05:00", file=(2019, 13)),
    trip("2020-10-10 10:00", file=(2021, 2)),
    trip(None, file=(2021, 3)),
]

REISSUES = [
    *(
        reissued_trip("2020-05-02 10:00", payment_type=code, congestion_surcharge=code)
        for code in (
            " 1",
            "02",
            "",
            " ",
            "CARD",
            "2,5",
            "+1",
            "-7",
            "1.",
            ".5",
            "1e3",
            "1\n",
            None,
        )
    ),
    reissued_trip("2020-05-03 10:00", payment_type="1234567890", passenger_count=2**31),
    *[reissued_trip(file=(2019, 12), tip_amount=3.0, total_amount=13.0)] * 2,
    reissued_trip(
        None, file=(2020, 10), route=(None, None), vendorid=None, total_amount=1.0
    ),
    reissued_trip("2021-01-09 10:00"),
]

ZONES = [
    (1, "North", 'Old "Town", East', "Inner"),
    (2, "Unknown", "Same Name", "NA"),
    (3, None, None, None),
    (4, "north ", "Same Name", "Outer"),
    (5, "Süd", "Never\\Used", "Outer"),
]

_ZONE_HEADER = '"LocationID","Borough","Zone","service_zone"'
_UNCHANGED_ZONES = ['1,"North","Old ""Town"", East","Inner"', '2,"South", Pier\\ ,""']
ZONE_LINES = [
    *make_line_rows(
        date(2019, 1, 15),
        lines=[
            _ZONE_HEADER,
            *_UNCHANGED_ZONES,
            "",
            " ",
            '001,"Repeated","Id","x"',
            '"4","Süd 港"',
            "+5,Signed,Id,x,spare",
            "2147483647,Ten,Digits,x",
            "2147483648,Too,Large,x",
            "٣,Other,Digits,x",
            _ZONE_HEADER,
            "",
        ],
    ),
    *make_line_rows(
        date(2019, 7, 5), lines=[_ZONE_HEADER, _UNCHANGED_ZONES[1], "4,Süd 港,,"]
    ),
    *make_line_rows(date(2019, 11, 1), lines=["", *_UNCHANGED_ZONES, "9,Gone,Soon,x"]),
    *make_line_rows(
        date(2019, 11, 3), lines=["1,West,Renamed,Inner", _UNCHANGED_ZONES[1]], first=2
    ),
    *make_line_rows(date(2020, 2, 1), lines=[_ZONE_HEADER]),
    *make_line_rows(date(2020, 6, 1), lines=_UNCHANGED_ZONES, first=2),
]

_CSV_HEADER = "VendorID, TPEP_pickup_datetime ,fare_amount,store_and_fwd_flag,,Fare_Amount,odd_fee"
CSV_LINES = [
    *make_line_rows(
        "a.csv",
        "yellow",
        lines=[
            _CSV_HEADER,
            *["1,2018-03-11 02:30:00,9.50,N,,1,"] * 2,
            " -2 , 2018-10-01 00:00:00 ,.5,N ,x,1.,2",
            "",
            " ",
            _CSV_HEADER,
            _CSV_HEADER.lower(),
            "1,2018-02-30 10:00:00,$9.50, ,,n/a,?",
            "1234567890,2018-09-01 24:00:00,12..5,,,-,.",
            "+1,2018-9-1 1:00:00,1e3,,,NaN,",
            '1\t,2018-09-01T10:00:00,"1",,,,',
            "1,2018-09-01 10:0",
            "1,2018-09-01 10:00:00,1,N,,1,1,1",
            ",,,,,,",
        ],
    ),
    *make_line_rows(
        "b.csv",
        "green",
        lines=[
            "trip_type,vendor_id,lpep_dropoff_datetime,year",
            "2,7,2018-12-31 23:59:59,1999",
        ],
    ),
    *make_line_rows("only_header.csv", "green", lines=["vendorid"]),
    *make_line_rows("no_header.csv", "green", lines=["vendorid", "1", ""], first=2),
    *make_line_rows("other.csv", "blue", lines=["vendorid", "5"]),
]

_EARLY = datetime(2021, 1, 1)
_LATE = datetime(2021, 6, 1)
LANDING_OBJECTS = [
    ("trip data/green_tripdata_2019-01.parquet", 10, _EARLY),
    ("raw/green_taxi/trip_2019_01.parquet", 10, _EARLY),
    ("trip data/green_tripdata_2019-02.parquet", 10, _LATE),
    ("raw/green_taxi/trip_2019_02.parquet", 10, _EARLY),
    ("trip data/green_tripdata_2019-03.parquet", 10, _EARLY),
    ("raw/green_taxi/trip_2019_03.parquet", 0, _LATE),
    ("trip data/yellow_tripdata_0019-12.parquet", 7, _EARLY),
    ("raw/yellow_taxi/trip_2019_04.parquet", 262_144_000, _EARLY),
    ("trip data/green_tripdata_2019-13.parquet", 1, _EARLY),
    ("trip data/green_tripdata_2019-05.parquet\n", 1, _EARLY),
    ("trip data/Green_tripdata_2019-05.parquet", 1, _EARLY),
    ("raw/green_taxi/trip_2019_05.parquet.tmp", 1, _EARLY),
    ("raw/green_taxi_old/trip_2019_05.parquet", 1, _EARLY),
    ("raw/zone_lookup_taxi/", 0, _EARLY),
]

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
TRUSTED_OBJECTS = [
    (f"trusted/{key}", size, _EARLY)
    for key, size in {
        "t/year=2019/month=6/a.parquet": 0,
        "t/year=2019/month=06/b.parquet": 1_048_576,
        "t/year=2019/month=7/c.parquet": 262_144_001,
        "t/year=2019/month=8/d.parquet": 262_144_000,
        f"t/year={_NULL_PARTITION}/month={_NULL_PARTITION}/e.parquet": 0,
        "t/year=2019/month=6/.a.parquet": 1,
        "t/year=2019/month=6/_b.parquet": 1,
        "t/year=2019/month=6/.parquet": 1,
        "t/year=2019/month=6/a.parquet.crc": 1,
        "t/year=20190/month=6/a.parquet": 1,
        "t/_temporary/0/year=2019/month=6/a.parquet": 1,
        "/year=2019/month=6/a.parquet": 1,
    }.items()
]

REQUESTS = [
    (request_id, *arguments)
    for request_id, arguments in enumerate(
        [
            ("green", None, None),
            ("yellow", "0019", "03-04"),
            ("zone_lookup", "20", "9-1"),
            ("Green", "bad", "bad"),
            ("green", "２０２０", "bad"),
            ("green", "2020\n", None),
            *(
                ("green", "2020", text)
                for text in ("5-3", "0-2", "1-13", "7", "", " 1-2", "1-2\n")
            ),
        ]
    )
]


def definition(required: list[str] | None = None, **fields: str | dict) -> str:
    """Build a JSON Schema string from fields given as type names or full property definitions."""
    properties = {
        name: spec if isinstance(spec, dict) else {"type": spec}
        for name, spec in fields.items()
    }
    return json.dumps(
        {"properties": properties} | ({"required": required} if required else {})
    )


SCHEMA_VERSIONS = [
    (
        "yellow_taxi",
        1,
        definition(
            vendor_id={"type": "integer", "format": "int64"},
            pickup_datetime={"type": "string", "format": "date-time"},
            Shared="boolean",
            untyped={},
            either={"type": ["number", "null"]},
            year="integer",
            month="integer",
        ),
    ),
    (
        "green_taxi",
        1,
        definition(trip_type="integer", month="integer", **{"a.b `c`": "number"}),
    ),
    ("cut_off", 1, definition(a="string")[:-1]),
    ("no_fields", 1, definition()),
    ("not a table name", 1, definition(a="string")),
    ("../escape", 1, definition(a="string")),
    ("listed", 1, '{"properties": ["a"]}'),
    ("later", 2, definition(a="string")),
]

TABLES = {
    "green_trips": TRIPS,
    "yellow_trips": TRIPS[1:],
    "yellow_reissues": REISSUES,
    "zone_lookup": ZONES,
    "zone_csv_lines": ZONE_LINES,
    "trip_csv_lines": CSV_LINES,
    "landing_objects": LANDING_OBJECTS,
    "trusted_objects": TRUSTED_OBJECTS,
    "ingest_requests": REQUESTS,
    "schema_versions": SCHEMA_VERSIONS,
}
