"""Lightweight, immutable plans that describe how a collection is partitioned."""

from keyslice.plans.budget import Budget, FixedTarget
from keyslice.plans.ranges import RangePlan
from keyslice.plans.slots import Slots

Plan = RangePlan | Slots

__all__ = ["Budget", "FixedTarget", "Plan", "RangePlan", "Slots"]
