"""Snappy Parquet tables partitioned by year and month."""

from __future__ import annotations

import secrets
from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame

from hailhouse.months import Month
from hailhouse.schemas import MONTH_COLUMNS, Columns, to_ddl, quoted
from hailhouse.sources.storage import Storage

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def list_month_partitions(storage: Storage, root: str) -> dict[Month, str]:
    """Map each month to its directory in a table partitioned by year and month."""

    def list_partitions(directory: str) -> dict[int | None, str]:
        names = (name for name in storage.names(directory) if "=" in name)
        paths = {name.partition("=")[2]: f"{directory}/{name}" for name in names}
        return {
            None if value == NULL_PARTITION else int(value): path
            for value, path in paths.items()
        }

    return {
        Month(year, month): path
        for year, year_dir in list_partitions(root).items()
        for month, path in list_partitions(year_dir).items()
    }


class MonthlyTable:
    """A month-partitioned table with an explicit schema. Supports one writer at a time.

    Writes do not repartition their input; use ``operators.layout`` to control the file layout.
    """

    def __init__(self, storage: Storage, path: str, columns: Columns) -> None:
        self.storage = storage
        self.path = path
        self.columns = {**columns, **MONTH_COLUMNS}

    def exists(self) -> bool:
        return self.storage.exists(self.path)

    def last_batch(self) -> int | None:
        """Return the last micro-batch ID, or None if the table is not a streaming sink."""
        text = self.storage.read_text(f"{self.path}/_last_batch")
        return None if text is None else int(text)

    def note_batch(self, batch_id: int) -> None:
        """Record a micro-batch ID, which also marks the table as a streaming sink."""
        self.storage.write_text(f"{self.path}/_last_batch", str(batch_id))

    def check_batch_fed(self) -> None:
        """Raise ValueError if the table is a streaming sink."""
        if self.last_batch() is not None:
            raise ValueError(
                f"{self.path} is fed by a stream, whose rows a load would double"
            )

    def month_path(self, month: Month) -> str:
        """Return a month's partition path, whether or not it exists."""
        year, month_num = (
            NULL_PARTITION if value is None else f"{value:d}" for value in month
        )
        return f"{self.path}/year={year}/month={month_num}"

    def create(self, months: Iterable[Month] = ()) -> None:
        """Create directories for the table and any given calendar months, without adding rows."""
        self.storage.make_folder(self.path)
        for month in months:
            self.storage.make_folder(self.month_path(month))

    def months(self) -> list[Month]:
        """List all month partitions ever written, including those that are now empty."""
        return list(list_month_partitions(self.storage, self.path))

    def read(self) -> DataFrame:
        """Read the table. Filters on ``year`` and ``month`` use partition pruning."""
        return self.storage.spark.read.schema(to_ddl(self.columns)).parquet(self.path)

    def read_as_stored(self, months: Collection[Month] | None = None) -> DataFrame:
        """Read all ``stored_columns``, for jobs that rewrite or repair the table.

        If ``months`` is given, files in other partitions are neither listed nor read.
        """
        return self._scan([self.path] if months is None else self._folders(months))

    def read_apart(self, months: Collection[Month]) -> list[DataFrame]:
        """Like ``read_as_stored``, but with one scan per month so no task spans two months."""
        return [self._scan([partition_dir]) for partition_dir in self._folders(months)]

    def stored_columns(self) -> Columns:
        """Return the columns that writers must supply. Extra columns are dropped on write."""
        return self.columns

    def append(self, df: DataFrame) -> None:
        """Append rows as new files, leaving existing files unchanged.

        A job commit includes all completed task output in its attempt directory, even output
        left by a killed application. Each append therefore uses its own random attempt ID.
        """
        attempt_options = {"mapreduce.job.application.attempt.id": secrets.randbits(31)}
        self._write(df, "append", **attempt_options)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self._write(df, "overwrite", partitionOverwriteMode="static")

    def replace_months(self, df: DataFrame, months: Collection[Month] = ()) -> None:
        """Overwrite the partitions present in ``df`` and truncate any others in ``months``.

        Old files remain until the job commits, so ``df`` can read from this same table and
        lost tasks can be retried.
        """
        old_files = {
            path: next(self.storage.names(path), None) for path in self._folders(months)
        }
        self._write(df, "overwrite", partitionOverwriteMode="dynamic")
        for partition_dir, filename in old_files.items():
            # If an old file still exists, the overwrite wrote no rows to this partition.
            if filename and self.storage.exists(f"{partition_dir}/{filename}"):
                empty_df = (
                    df.select(*self.stored_columns()).drop(*MONTH_COLUMNS).limit(0)
                )
                empty_df.write.parquet(
                    partition_dir, mode="overwrite", compression="snappy"
                )

    def _scan(self, paths: Collection[str]) -> DataFrame:
        reader = self.storage.spark.read.schema(to_ddl(self.stored_columns()))
        return (reader.option("basePath", self.path) if paths else reader).parquet(
            *paths
        )

    def _folders(self, months: Collection[Month]) -> list[str]:
        partitions = list_month_partitions(self.storage, self.path) if months else {}
        return [path for month, path in partitions.items() if month in months]

    def _write(self, df: DataFrame, mode: str, **options: str | int) -> None:
        writer = df.selectExpr(*map(quoted, self.stored_columns())).write.options(
            **options
        )
        writer.parquet(
            self.path, mode, partitionBy=list(MONTH_COLUMNS), compression="snappy"
        )
