"""Validate the options of a read job and parse them into a partitioning strategy."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass

from keyslice.plans.budget import Budget
from keyslice.plans.slots import INT_RANGE, Slots

# Supported read options. Names are case-insensitive (ASCII only).
OPTION_NAMES = (
    "collection",
    "partitioner",
    "partitionKey",
    "approxDocsPerSecond",
    "readBatchSize",
    "lowestNumber",
    "highestNumber",
)
# Additional options that describe the data source. All others are passed to Spark's reader.
SOURCE_OPTION_NAMES = (
    "path",
    "format",
    "schema",
    "match",
    "pushdown",
    "statistics",
    "pinnedVersion",
)
DEFAULT_KEY = "_id"


class OptionError(ValueError):
    """An option is missing, malformed, or refers to something that does not exist."""


@dataclass(frozen=True)
class ReadOptions:
    """The collection to read and how to partition it: by budgeted key ranges or integer slots."""

    collection: str
    key: str
    strategy: Budget | Slots

    @property
    def tasks(self) -> int:
        """The requested parallelism."""
        return (
            self.strategy.tasks
            if isinstance(self.strategy, Budget)
            else self.strategy.count
        )

    @classmethod
    def parse(cls, options: Mapping[str, str]) -> ReadOptions:
        """Parse and validate an option map without reading any data.

        If option names differ only in case, the last one takes precedence. Options that the chosen
        partitioner does not use are ignored, even if malformed.

        Raises:
            OptionError: on the first missing or invalid option.
        """
        option_map = _OptionMap(options)
        collection = option_map.text("collection")
        partitioner = option_map.text("partitioner")
        if partitioner == "ranges":
            return cls(
                collection,
                option_map.text("partitionKey", DEFAULT_KEY),
                option_map.budget(),
            )
        if partitioner == "numbers":
            return cls(collection, option_map.text("partitionKey"), option_map.slots())
        raise OptionError(
            f"partitioner must be 'ranges' or 'numbers', not {partitioner!r}"
        )


@dataclass(frozen=True)
class SourceOptions:
    """The location of a data source and how to parse, filter and partition its rows.

    Attributes:
        schema: The schema as a DDL string, if it cannot be inferred from the format.
        match: A SQL predicate to filter the rows by.
        pushdown: Whether to push each partition's predicate down to the source instead of
            shuffling. None (``auto``) picks the cheaper approach based on source statistics.
        statistics: Whether counts, bounds and ranges come from source statistics.
        version: The pinned source version to read, or None for the latest.
        reader_options: All remaining options, passed to Spark's reader unchanged.
    """

    path: str
    format: str
    schema: str | None
    match: str | None
    pushdown: bool | None
    statistics: bool
    version: int | None
    reader_options: Mapping[str, str]
    read: ReadOptions

    @classmethod
    def parse(cls, options: Mapping[str, str]) -> SourceOptions:
        """Parse options like ``ReadOptions.parse``. The collection name defaults to the path."""
        option_map = _OptionMap(options)
        path = option_map.text("path")
        source_format = option_map.text("format", "parquet")
        pushdown = (
            None
            if option_map.text("pushdown", "") == "auto"
            else option_map.flag("pushdown")
        )
        statistics = option_map.flag("statistics")
        version = (
            option_map.integer("pinnedVersion")
            if option_map.text("pinnedVersion", "")
            else None
        )
        if (
            pushdown or statistics or version is not None
        ) and source_format != "parquet":
            raise OptionError(
                "only parquet sources offer pushdown, statistics and pinned versions"
            )
        known_names = {name.lower() for name in OPTION_NAMES + SOURCE_OPTION_NAMES}
        return cls(
            path,
            source_format,
            schema=option_map.text("schema", "") or None,
            match=option_map.text("match", "") or None,
            pushdown=pushdown,
            statistics=statistics,
            version=version,
            reader_options={
                k: v for k, v in options.items() if k.lower() not in known_names
            },
            read=ReadOptions.parse({"collection": path, **options}),
        )


class _OptionMap:
    def __init__(self, options: Mapping[str, str]) -> None:
        self._values = {
            name.lower(): value for name, value in options.items() if name.isascii()
        }

    def text(self, name: str, default: object = None) -> str:
        value = self._values.get(name.lower(), default)
        if value is None:
            raise OptionError(f"option {name} is required")
        return str(value)

    def integer(self, name: str, default: int | None = None) -> int:
        value = self.text(name, default)
        match = re.fullmatch(r"([+-]?)0*([0-9]{1,10})", value)
        if not match or (number := int(match[1] + match[2])) not in INT_RANGE:
            raise OptionError(f"option {name} must be a 32-bit integer, not {value!r}")
        return number

    def flag(self, name: str) -> bool:
        value = self.text(name, "false")
        if value not in ("true", "false"):
            raise OptionError(f"option {name} must be 'true' or 'false', not {value!r}")
        return value == "true"

    def budget(self) -> Budget:
        rows_per_second = self.integer("approxDocsPerSecond", Budget.rows_per_second)
        batch_size = self.integer("readBatchSize", Budget.batch_size)
        try:
            return Budget(rows_per_second, batch_size)
        except ValueError as error:
            raise OptionError(str(error)) from error

    def slots(self) -> Slots:
        return Slots(self.integer("lowestNumber"), self.integer("highestNumber"))
