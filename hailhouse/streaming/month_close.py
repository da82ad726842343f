"""Finalize each pickup month after a grace period and quarantine late-arriving trips.

Progress is measured by source file month, as files arrive oldest first, never by trip timestamps.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, isnull, lit, sequence, struct, when
from pyspark.sql.streaming import StreamingQuery

from hailhouse.frames import create_local_df, union_by_name
from hailhouse.lake import Lake
from hailhouse.months import Month, month_number
from hailhouse.operators.conform import to_trusted
from hailhouse.schemas import (
    FILE_COLUMNS,
    MONTH_COLUMNS,
    Columns,
    to_ddl,
    table_name,
    get_trip_dataset,
)
from hailhouse.sources.versioned_table import next_version_number
from hailhouse.streaming.files import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_raw_stream,
    start,
)
from hailhouse.streaming.marts import is_published_for_batch

_COUNT_COLUMNS = {
    **MONTH_COLUMNS,
    **FILE_COLUMNS,
    "trips": "bigint",
    "too_late": "bigint",
}


class MonthClose:
    """Track a dataset's running counts, final counts for closed months, and quarantined rows.

    A trip is counted if its file month is at most ``grace`` months after its pickup. A month closes
    once a file past its grace period arrives and all landed files within it are fully processed.
    """

    def __init__(self, lake: Lake, dataset: str, grace_months: int = 1) -> None:
        self.lake = lake
        self.dataset = dataset
        self.grace = grace_months
        name = f"{table_name(dataset)}_month_close"
        self._folder = f"{lake.root}/refined/{name}"
        self._tallies = lake.mart(f"{name}/tallies")

    def start(self, trigger: TriggerConfig = AVAILABLE_NOW) -> StreamingQuery:
        """Start streaming from the raw zone. A file's parts may span batches and arrive in any order."""
        raw_df = read_raw_stream(self.lake, self.dataset, trigger.max_files)
        writer = to_trusted(
            raw_df, self.dataset, FILE_COLUMNS
        ).writeStream.foreachBatch(self.book)
        return start(writer, self.lake, f"month_close_{self.dataset}", trigger)

    def closed(self) -> DataFrame:
        """Return each closed month's trip count as recorded when it closed."""
        return self._read("closed", {**MONTH_COLUMNS, "trips": "bigint"})

    def diverted(self) -> DataFrame:
        """Return the quarantined rows, which are excluded from the monthly trip counts.

        ``reason`` is 'no_pickup', 'too_late', or 'month_closed' if the whole file arrived out of order.
        """
        quarantined_df = self._entries().where("reason IS NOT NULL")
        copy_index = explode(sequence(lit(1), "count")).alias("copy")
        return quarantined_df.select(
            "trip.*", *MONTH_COLUMNS, *FILE_COLUMNS, "reason", copy_index
        ).drop("copy")

    def status(self) -> DataFrame:
        """Return each pickup month's accepted and quarantined row counts, and whether it is closed."""
        final_counts = self.closed().selectExpr(*MONTH_COLUMNS, "trips AS final_trips")
        return (
            _sum_counts(self._stored_tallies(), *MONTH_COLUMNS)
            .where("year IS NOT NULL")
            .join(final_counts, list(MONTH_COLUMNS), "left")
            .selectExpr(
                *MONTH_COLUMNS,
                "coalesce(final_trips, trips) AS trips",
                "too_late",
                "final_trips IS NOT NULL AS closed",
            )
        )

    def book(self, trips: DataFrame, batch_id: int) -> None:
        """Process one micro-batch, scanning its input only once.

        The running counts are committed last. A batch replayed before that commit starts from the
        same state and overwrites its own directories with the same rows. After it, replays are skipped.
        """
        current = self._tallies.latest()
        if is_published_for_batch(current, batch_id):
            return
        state = current.notes if current else {"horizon": None, "sizes": []}
        was_closed = self._is_closed_by(state["horizon"])
        reason = self._reason(was_closed).alias("reason")
        quarantined_trip = when(
            reason.isNotNull(), struct(*get_trip_dataset(self.dataset).columns)
        )
        entries = trips.groupBy(
            *MONTH_COLUMNS, *FILE_COLUMNS, reason, quarantined_trip.alias("trip")
        ).count()
        self._write("entries", batch_id, entries)

        batch_counts = self._entries(f"entries/batch={batch_id}").selectExpr(
            "*",
            "if(reason IS NULL, count, 0) AS trips",
            "if(reason IS NULL, 0, count) AS too_late",
        )
        counts = _sum_counts(
            union_by_name([batch_counts, self._stored_tallies()]),
            *MONTH_COLUMNS,
            *FILE_COLUMNS,
        )
        staged = self._tallies.write_draft(counts)
        updated_counts = self._tallies.rows_of(staged)
        state = {**self._progress(updated_counts, state), "batch_id": batch_id}
        is_closed = self._is_closed_by(state["horizon"])
        already_closed = self._stored_tallies().where(was_closed)
        newly_closed = updated_counts.where(is_closed).join(
            already_closed, list(MONTH_COLUMNS), "anti"
        )
        self._write(
            "closed",
            batch_id,
            _sum_counts(newly_closed, *MONTH_COLUMNS).drop("too_late"),
        )
        self._tallies.commit(staged, state, next_version_number(current))

    def _progress(self, counts: DataFrame, previous_state: dict) -> dict:
        """Return each landed file's row count and the ``horizon`` before which all files are processed."""
        expected_counts = {
            Month(*file): row_count for file, row_count in previous_state["sizes"]
        }
        new_files = set(self.lake.raw.listed(self.dataset)).difference(expected_counts)
        for raw_df in self.lake.raw.trip_files(self.dataset, new_files):
            for *file, row_count in raw_df.groupBy(*FILE_COLUMNS).count().collect():
                expected_counts[Month(*file)] = row_count
        processed_counts: Counter = Counter()
        for row in _sum_counts(counts, *FILE_COLUMNS).collect():
            processed_counts[Month(*row[:2])] = row.trips + row.too_late
        horizon = previous_state["horizon"]
        if processed_counts:
            pending_files = [
                file
                for file, row_count in expected_counts.items()
                if processed_counts[file] < row_count
            ]
            year, month = min([max(processed_counts), *pending_files])
            horizon = max(year * 12 + month, horizon or year * 12 + month)
        return {"horizon": horizon, "sizes": list(expected_counts.items())}

    def _reason(self, was_closed: Column) -> Column:
        return (
            when(isnull("year"), "no_pickup")
            .when(month_number(*FILE_COLUMNS) - month_number() > self.grace, "too_late")
            .when(was_closed, "month_closed")
        )

    def _is_closed_by(self, horizon: int | None) -> Column:
        return lit(False) if horizon is None else month_number() + self.grace < horizon

    def _stored_tallies(self) -> DataFrame:
        current = self._tallies.latest()
        if current is None:
            return create_local_df(self.lake.spark, [], to_ddl(_COUNT_COLUMNS))
        return self._tallies.rows_of(current)

    def _entries(self, name: str = "entries") -> DataFrame:
        """Read row counts by pickup month and source file, with one entry per distinct quarantined trip."""
        trip_type = f"struct<{to_ddl(get_trip_dataset(self.dataset).columns)}>"
        entry_columns = {"reason": "string", "trip": trip_type, "count": "bigint"}
        return self._read(name, {**MONTH_COLUMNS, **FILE_COLUMNS, **entry_columns})

    def _write(self, name: str, batch_id: int, df: DataFrame) -> None:
        df.write.parquet(f"{self._folder}/{name}/batch={batch_id}", mode="overwrite")

    def _read(self, name: str, columns: Columns) -> DataFrame:
        self.lake.storage.make_folder(f"{self._folder}/{name}")
        df = self.lake.spark.read.schema(to_ddl(columns)).parquet(
            f"{self._folder}/{name}"
        )
        return df.select(*columns)


def _sum_counts(counts: DataFrame, *keys: str) -> DataFrame:
    return counts.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in ("trips", "too_late"))
    )
