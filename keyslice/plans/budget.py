"""Throughput budgets that determine parallelism and target partition size."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import call_function, greatest, lit


@dataclass(frozen=True)
class Budget:
    """The read throughput budget for a source. Each task is assumed to fetch one batch per second.

    The budget is only used to size partitions; it does not enforce a rate limit.
    """

    rows_per_second: int = 1000
    batch_size: int = 50

    def __post_init__(self) -> None:
        if not 1 <= self.batch_size <= self.rows_per_second:
            raise ValueError(
                f"batch size {self.batch_size} must be between 1 and "
                f"the rate of {self.rows_per_second} rows per second"
            )

    @classmethod
    def of_tasks(cls, tasks: int) -> Budget:
        """Return a budget that allows exactly ``tasks`` tasks."""
        return cls(rows_per_second=tasks, batch_size=1)

    @property
    def tasks(self) -> int:
        """The number of tasks that can read concurrently."""
        return self.rows_per_second // self.batch_size

    def target(self, total: int) -> int:
        """Return the target partition size, ``total // tasks``, with a minimum of 1."""
        return max(1, total // self.tasks)

    def target_column(self, total: Column) -> Column:
        """Return ``target`` as a Spark expression."""
        return greatest(lit(1), call_function("div", total, lit(self.tasks)))


@dataclass(frozen=True)
class FixedTarget(Budget):
    """A budget with a fixed target partition size, independent of the input row count."""

    size: int = 1

    def target(self, total: int) -> int:
        """Return the fixed target size."""
        return self.size

    def target_column(self, total: Column) -> Column:
        """Return the fixed target size as a Spark expression."""
        return lit(self.size).cast("long")
