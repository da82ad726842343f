"""Trip demand by location and time.

``zones`` is the zone lookup table: one row per ``location_id`` with its ``borough`` and ``zone``.
For aggregate results, trips are pre-aggregated by zone before joining the lookup, so busy zones
do not skew the join.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    inline,
    lit,
    row_number,
    sequence,
    struct,
    when,
)

from hailhouse.functions.clock import (
    day_start,
    ends_within_a_day,
    hour_start,
    pickup_date,
)
from hailhouse.functions.conversions import sum_cents
from hailhouse.functions.labels import pickup_time_bucket
from hailhouse.operators.joins import fits_broadcast, join_lookup
from hailhouse.schemas import GREEN, ROUTE_KEY

UNKNOWN_BOROUGH = "Unknown"

_ENDS = ("pickup", "dropoff")


def with_zones(
    trips: DataFrame, zones: DataFrame, small: bool | None = None
) -> DataFrame:
    """Enrich trips with the non-key columns of ``zones``, prefixed 'pickup_' and 'dropoff_'.

    The added columns are null for a null or unmatched id. See ``join_lookup`` for ``small``.
    """
    small = fits_broadcast(zones) if small is None else small
    for prefix in _ENDS:
        trips = join_lookup(
            trips,
            _prefix_columns(zones, prefix),
            [f"{prefix}_location_id"],
            small=small,
        )
    return trips


def borough_flows(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Count trips per taxi type and borough pair, with their share of the pickup borough's total."""
    routes = trips.groupBy("taxi_type", *ROUTE_KEY).count()
    for prefix in _ENDS:
        boroughs = _prefix_columns(zones.select("location_id", "borough"), prefix)
        routes = routes.join(boroughs, f"{prefix}_location_id", "left")
    origin_window = Window.partitionBy("taxi_type", "pickup_borough")
    return (
        routes.fillna(UNKNOWN_BOROUGH, ["pickup_borough", "dropoff_borough"])
        .groupBy("taxi_type", "pickup_borough", "dropoff_borough")
        .agg(F.sum("count").alias("trips"))
        .withColumn("share", col("trips") / F.sum("trips").over(origin_window))
    )


def top_pickup_zones(trips: DataFrame, zones: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank the busiest pickup zones per taxi type and three-hour bucket; ties go to the lower id."""
    rank_window = Window.partitionBy("taxi_type", "span").orderBy(
        desc("trips"), "location_id"
    )
    return (
        _rename_pickup_location(trips)
        .where("location_id IS NOT NULL")
        .groupBy("taxi_type", pickup_time_bucket().alias("span"), "location_id")
        .agg(count("*").alias("trips"))
        .withColumn("place", row_number().over(rank_window))
        .where(col("place") <= top_n)
        .join(
            zones.selectExpr("location_id", "zone AS zone_name"), "location_id", "left"
        )
        .select("taxi_type", "span", "place", "location_id", "zone_name", "trips")
    )


def year_over_year(trips: DataFrame, base_year: int, year: int) -> DataFrame:
    """Compare two years by pickup zone and month: trip counts, growth and green taxi share."""
    years = (base_year, year)
    is_green = col("taxi_type") == GREEN.taxi_type
    return (
        _rename_pickup_location(trips)
        .where(col("year").isin(*years))
        .groupBy("location_id", "month")
        .agg(
            *(count_if(col("year") == y).alias(f"trips_{y}") for y in years),
            *(
                count_if(is_green & (col("year") == y)).alias(f"green_{y}")
                for y in years
            ),
        )
        .selectExpr(
            "location_id",
            "month",
            *(f"trips_{y}" for y in years),
            f"try_divide(trips_{year} - trips_{base_year}, trips_{base_year}) AS growth",
            *(f"try_divide(green_{y}, trips_{y}) AS green_share_{y}" for y in years),
        )
    )


def count_daily_pickups(trips: DataFrame) -> DataFrame:
    """Count ``trips`` per ``location_id`` and ``pickup_date``. Days without trips have no row."""
    grouped = _rename_pickup_location(trips).groupBy(
        "location_id", pickup_date().alias("pickup_date")
    )
    return grouped.agg(count("*").alias("trips"))


def fill_missing_dates(
    daily_pickups: DataFrame, zones: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Zero-fill ``count_daily_pickups`` output for every zone in ``zones`` and date in the range."""
    pickups_in_range = daily_pickups.where(
        col("pickup_date").between(start_date, end_date)
    )
    dates = explode(sequence(lit(start_date), lit(end_date)))
    return (
        zones.select("location_id", dates.alias("pickup_date"))
        .join(pickups_in_range, ["location_id", "pickup_date"], "left")
        .fillna(0, "trips")
    )


def with_rolling_weekly_mean(daily_pickups: DataFrame) -> DataFrame:
    """Add ``mean_7d`` to a daily series with no gaps; it is null for a zone's first six days."""
    week_window = (
        Window.partitionBy("location_id").orderBy("pickup_date").rowsBetween(-6, 0)
    )
    is_full_week = count("*").over(week_window) == 7
    return daily_pickups.withColumn(
        "mean_7d", when(is_full_week, avg("trips").over(week_window))
    )


def aggregate_daily_totals(trips: DataFrame) -> DataFrame:
    """Return the trip count and total amount in cents per taxi type and day."""
    return trips.groupBy("taxi_type", pickup_date().alias("pickup_date")).agg(
        count("*").alias("trips"), sum_cents("total_amount").alias("total_cents")
    )


def count_hourly_borough_pickups(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Count pickups per hour and borough. ``trips`` may be a streaming DataFrame."""
    enriched = join_lookup(
        _rename_pickup_location(trips),
        zones.select("location_id", "borough"),
        ["location_id"],
    )
    return enriched.groupBy(
        hour_start(col("pickup_datetime")).alias("hour_start"),
        coalesce("borough", lit(UNKNOWN_BOROUGH)).alias("borough"),
    ).agg(count("*").alias("trips"))


def compute_peak_concurrent_trips(trips: DataFrame) -> DataFrame:
    """Return peak concurrent trips at any pickup, and when it first occurs, per taxi type and day.

    Uses a sweep line: each trip emits +1 at pickup and -1 at dropoff. A trip that crosses midnight
    emits another +1 at midnight, so each day can be summed independently. Running sums are computed
    within each minute and then across minutes, so no single task sorts a whole day's events.
    """
    start = col("pickup_datetime")
    end = col("dropoff_datetime")
    midnight = day_start(end)

    def make_event(event_time: Column, delta: int, is_pickup: bool = False) -> Column:
        fields = {"at": event_time, "change": lit(delta), "is_pickup": lit(is_pickup)}
        return struct(*(value.alias(name) for name, value in fields.items()))

    events = array(
        make_event(start, 1, is_pickup=True),
        make_event(end, -1),
        make_event(when(midnight > start, midnight), 1),
    )
    net_deltas = (
        trips.where(ends_within_a_day())
        .select("taxi_type", inline(events))
        .where("at IS NOT NULL")
        .groupBy("taxi_type", "at")
        .agg(F.sum("change").alias("change"), F.max("is_pickup").alias("is_pickup"))
        .selectExpr(
            "*", "DATE(at) AS pickup_date", "hour(at) * 60 + minute(at) AS minute"
        )
    )

    day_keys = ("taxi_type", "pickup_date")
    minute_window = Window.partitionBy(*day_keys, "minute").orderBy("at")
    # The minimum of (-level, at) selects the highest concurrency, with ties broken by earliest time.
    minute_stats = (
        net_deltas.withColumn("level", F.sum("change").over(minute_window))
        .groupBy(*day_keys, "minute")
        .agg(
            F.sum("change").alias("change"),
            expr("min(struct(-level AS depth, at)) FILTER (WHERE is_pickup) AS peak"),
        )
    )
    active_before_minute = F.sum("change").over(
        Window.partitionBy(*day_keys).orderBy("minute")
    ) - col("change")
    return (
        minute_stats.withColumn("carried_in", active_before_minute)
        .where("peak IS NOT NULL")
        .groupBy(*day_keys)
        .agg(
            expr("min(struct(peak.depth - carried_in AS depth, peak.at AS at)) AS peak")
        )
        .selectExpr(*day_keys, "-peak.depth AS peak_trips", "peak.at AS peak_at")
    )


def _rename_pickup_location(trips: DataFrame) -> DataFrame:
    return trips.withColumnRenamed("pickup_location_id", "location_id")


def _prefix_columns(zones: DataFrame, prefix: str) -> DataFrame:
    return zones.toDF(*(f"{prefix}_{name}" for name in zones.columns))
