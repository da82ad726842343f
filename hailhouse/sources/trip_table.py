"""A trusted trip table and the ledger in which batch jobs track its source files."""

from __future__ import annotations

import json
from collections.abc import Collection, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame

from hailhouse.months import Month
from hailhouse.schemas import FILE_COLUMNS, Columns
from hailhouse.sources.monthly_table import MonthlyTable


class IncompleteLoadError(RuntimeError):
    """The table may be partially loaded, so downstream jobs must not use it yet."""


@dataclass(frozen=True)
class LoadLedger:
    """Source file lineage and load state for a table.

    Attributes:
        loaded: Files that were loaded in full.
        pending: Files whose write has started but not finished.
        reach: Maps each file that contributed rows, including through a merge, to all pickup
            months covered by any version of that file.
        incremental: Whether each file is expected to be loaded only once.
        under_repair: Pickup months whose rebuild has started but not finished.
    """

    loaded: frozenset[Month] = frozenset()
    pending: frozenset[Month] = frozenset()
    reach: Mapping[Month, frozenset[Month]] = field(default_factory=dict)
    incremental: bool = False
    under_repair: frozenset[Month] = frozenset()

    def months_of(self, files: Iterable[Month]) -> set[Month]:
        """Return the pickup months that may contain rows from the given files."""
        return {month for file in files for month in self.reach.get(file, ())}

    def files_reaching(self, months: Collection[Month]) -> set[Month]:
        """Return the files that may have rows in the given pickup months."""
        return {
            file
            for file, pickup_months in self.reach.items()
            if not pickup_months.isdisjoint(months)
        }


class TripTable(MonthlyTable):
    """A trip table partitioned by pickup month.

    In addition to its declared columns, the table stores each row's source file so that a
    single file's rows can be replaced later.
    """

    def ledger(self) -> LoadLedger:
        """Read the ledger, which is empty until a batch job has written to the table."""
        text = self.storage.read_text(self._ledger_path)
        if text is None:
            return LoadLedger()
        entries = json.loads(text)
        months_by_file = {
            Month(*file): _to_month_set(months) for file, months in entries["reach"]
        }
        month_sets = {
            name: _to_month_set(entries[name])
            for name in ("loaded", "pending", "under_repair")
        }
        return LoadLedger(
            reach=months_by_file, incremental=entries["incremental"], **month_sets
        )

    @contextmanager
    def writing(
        self,
        months_by_file: Mapping[Month, Iterable[Month]],
        *,
        whole: bool,
        incremental: bool = False,
    ) -> Iterator[None]:
        """Mark files as pending while their rows are written. They remain pending on failure.

        ``months_by_file`` maps each file to its pickup months. If ``whole`` is true, the files
        are marked as loaded on success.
        """
        previous = self.ledger()
        merged = {
            file: frozenset(previous.months_of([file]).union(months))
            for file, months in months_by_file.items()
        }
        incremental = incremental or previous.incremental
        ledger = replace(
            previous, reach={**previous.reach, **merged}, incremental=incremental
        )
        self._record(replace(ledger, pending=previous.pending.union(months_by_file)))
        yield
        loaded = previous.loaded.union(months_by_file if whole else ())
        self._record(
            replace(
                ledger,
                loaded=loaded,
                pending=previous.pending.difference(months_by_file),
            )
        )

    @contextmanager
    def repairing(self, months: Collection[Month]) -> Iterator[None]:
        """Mark months as under repair while they are rewritten. They remain marked on failure."""
        previous = self.ledger()
        self._record(
            replace(previous, under_repair=previous.under_repair.union(months))
        )
        yield
        self._record(
            replace(previous, under_repair=previous.under_repair.difference(months))
        )

    def check_batch_fed(self) -> None:
        """Raise if the table has rows not tracked by its ledger, as a load would duplicate them."""
        super().check_batch_fed()
        if not self.storage.exists(self._ledger_path) and self.months():
            raise ValueError(
                f"{self.path} has rows but no ledger, so their files are unknown"
            )

    def check_finished(
        self, files: Collection[Month] = (), months: Collection[Month] = ()
    ) -> None:
        """Raise if a job is in progress or was interrupted, ignoring the given files and months."""
        ledger = self.ledger()
        if ledger.pending.difference(files):
            raise IncompleteLoadError(
                f"a load of {self.path} has not finished; run it again"
            )
        if ledger.under_repair.difference(months):
            raise IncompleteLoadError(
                f"a rebuild of {self.path} has not finished; run it again"
            )

    def read(self) -> DataFrame:
        """Read the table, raising ``IncompleteLoadError`` if it may be partially loaded."""
        self.check_finished()
        return super().read()

    def stored_columns(self) -> Columns:
        return {**self.columns, **FILE_COLUMNS}

    def _record(self, ledger: LoadLedger) -> None:
        entries = {**vars(ledger), "reach": list(ledger.reach.items())}
        self.storage.write_text(self._ledger_path, json.dumps(entries, default=list))

    @property
    def _ledger_path(self) -> str:
        return f"{self.path}/_ledger.json"


def _to_month_set(pairs: Iterable[list]) -> frozenset[Month]:
    return frozenset(map(Month._make, pairs))
