"""Object key layouts, relative to the source root and the lake root."""

from __future__ import annotations

from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import Column
from pyspark.sql.functions import col, substring, substring_index, when

from hailhouse.months import Month
from hailhouse.schemas import TRIP_DATASETS

RAW_FOLDER = "raw/%s_taxi/"
SOURCE_ZONE_KEY = "misc/taxi _zone_lookup.csv"
RAW_ZONE_KEY = "raw/zone_lookup_taxi/zone_lookup.csv"

# Long enough for any two integers and their separator.
_PERIOD_BYTES = 24


@dataclass(frozen=True)
class MonthlyKeyTemplate:
    """Template for ``<prefix><year><separator><month>.parquet`` keys. ``%s`` is the dataset."""

    prefix: str
    separator: str

    @property
    def template(self) -> str:
        """Format string for (dataset, year, month), valid in Python and ``format_string``."""
        return f"{self.prefix}%04d{self.separator}%02d.parquet"

    @property
    def pattern(self) -> str:
        """Spark regex that fully matches a valid key and captures dataset, year and month."""
        prefix = self.prefix % f"({'|'.join(TRIP_DATASETS)})"
        return rf"\A{prefix}([0-9]{{4}}){self.separator}(0[1-9]|1[0-2])\.parquet\z"

    def key(self, dataset: str, month: Month) -> str:
        return self.template % (dataset, *month)

    def file_columns(self, root_uri: str, dataset: str) -> dict[str, Column]:
        """Return expressions that parse ``file_year`` and ``file_month`` from a row's file path.

        Searching a long path costs more than reading the rest of the row, so paths with the
        expected prefix are sliced at a fixed byte offset. Other paths fall back to a search.
        """
        path = col("_metadata.file_path")
        prefix = f"{root_uri}/{quote(self.prefix % dataset)}"
        sliced = substring(path.cast("binary"), len(prefix.encode()) + 1, _PERIOD_BYTES)
        fallback = substring_index(path, self.prefix.partition("%s")[2], -1)
        suffix = when(path.startswith(prefix), sliced.cast("string")).otherwise(
            fallback
        )
        period = substring_index(suffix, ".", 1)
        return {
            "file_year": substring_index(period, self.separator, 1).cast("int"),
            "file_month": substring_index(period, self.separator, -1).cast("int"),
        }


SOURCE_TRIP_KEYS = MonthlyKeyTemplate("trip data/%s_tripdata_", "-")
RAW_TRIP_KEYS = MonthlyKeyTemplate("raw/%s_taxi/trip_", "_")
