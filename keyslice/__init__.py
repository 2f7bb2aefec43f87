"""Balanced, deterministic partitioning of large collections by a string key, on Spark."""

from keyslice.functions.keys import compound_key
from keyslice.operators.balance import balanced_plan, plan_ranges, refine_ranges
from keyslice.operators.buckets import NullKeyError
from keyslice.operators.evaluate import audit_ranges
from keyslice.operators.filters import filter_key_equals, filter_key_range, filter_match
from keyslice.operators.profile import (
    common_prefix,
    count_matched,
    covering_range,
    key_bounds,
    prefix_histogram,
    size_partitions,
)
from keyslice.operators.range_sets import assign_ranges, range_counts, range_report
from keyslice.operators.range_tables import close_gaps, pack_ranges
from keyslice.operators.report import PlanReport
from keyslice.operators.scan import LayoutError, scan_string_numbers, scan_string_ranges
from keyslice.operators.skew import hot_keys
from keyslice.operators.slots import number_slots
from keyslice.plans import Budget, RangePlan, Slots
from keyslice.plans.options import OptionError
from keyslice.sinks.backup import Backup, back_up
from keyslice.sinks.export import Export, VerificationError
from keyslice.sinks.ordered import store_in_key_order
from keyslice.sinks.range_table import PlanMismatchError, RangeTable
from keyslice.sinks.writers import export_ranges, export_slots, export_unseen
from keyslice.sources.blocks import record_blocks
from keyslice.sources.configured import load_configured, scan_configured
from keyslice.sources.costs import ReadCosts
from keyslice.sources.jdbc import scan_jdbc
from keyslice.sources.parquet import ParquetSource, TimeFolders
from keyslice.sources.pushed import scan_pushed
from keyslice.sources.snapshots import PinnedRead, Snapshot, SnapshotError, pin_version
from keyslice.sources.statistics import SourceStatistics

__all__ = [
    "Backup",
    "Budget",
    "Export",
    "LayoutError",
    "NullKeyError",
    "OptionError",
    "ParquetSource",
    "PinnedRead",
    "PlanMismatchError",
    "PlanReport",
    "RangePlan",
    "RangeTable",
    "ReadCosts",
    "Slots",
    "Snapshot",
    "SnapshotError",
    "SourceStatistics",
    "TimeFolders",
    "VerificationError",
    "assign_ranges",
    "audit_ranges",
    "back_up",
    "balanced_plan",
    "close_gaps",
    "common_prefix",
    "compound_key",
    "count_matched",
    "covering_range",
    "export_ranges",
    "export_slots",
    "export_unseen",
    "filter_key_equals",
    "filter_key_range",
    "filter_match",
    "hot_keys",
    "key_bounds",
    "load_configured",
    "number_slots",
    "pack_ranges",
    "pin_version",
    "plan_ranges",
    "prefix_histogram",
    "range_counts",
    "range_report",
    "record_blocks",
    "refine_ranges",
    "scan_configured",
    "scan_jdbc",
    "scan_pushed",
    "scan_string_numbers",
    "scan_string_ranges",
    "size_partitions",
    "store_in_key_order",
]
