"""A PySpark lakehouse that loads raw taxi trip files into trusted tables and versioned marts."""

from hailhouse.lake import Lake
from hailhouse.months import Month

__all__ = ["Lake", "Month"]
