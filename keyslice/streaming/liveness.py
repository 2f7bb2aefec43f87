"""Stateful processing of a change feed to detect keys transitioning between live and deleted."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from keyslice.functions.keys import resolve_string_key

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# One stateful call costs as much as processing a thousand keys, so keys are hashed into groups to
# amortize the overhead. Changing this number breaks existing checkpoints.
_NUM_KEY_GROUPS = 4096
_STATE_SCHEMA = "keys array<string>, change_ids array<long>, are_live array<boolean>"
_TRANSITION_SCHEMA = "key_value string, is_live boolean, is_first boolean"


def stream_liveness_transitions(changes: DataFrame, key: str) -> DataFrame:
    """Emit a row whenever a micro-batch changes a key's liveness.

    A key is live unless its change with the highest ``change_id`` is a delete. State stores only
    that id and the liveness flag per key, so stale and duplicate changes emit nothing. State is
    split into 4,096 key groups, and a batch touches only the groups that contain its keys. Changes
    with a null key are ignored.

    Returns:
        ``key_value``, its current ``is_live`` flag, and ``is_first``, which is true when the key
        first appears in the feed and its previous liveness is unknown.
    """
    liveness_df = changes.select(
        resolve_string_key(changes, key).alias("key_value"),
        col("change_id").cast("long"),
        (~col("change_type").eqNullSafe("delete")).alias("is_live"),
    ).dropna()
    return (
        liveness_df.mapInPandas(_keep_latest_per_key, liveness_df.schema)
        .withColumn("key_group", pmod(xxhash64("key_value"), lit(_NUM_KEY_GROUPS)))
        .groupBy("key_group")
        .applyInPandasWithState(
            _update_liveness_state,
            _TRANSITION_SCHEMA,
            _STATE_SCHEMA,
            "append",
            GroupStateTimeout.NoTimeout,
        )
    )


def _keep_latest_per_key(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Keep each frame's latest change per key before the shuffle, to limit skew from hot keys."""
    for frame in frames:
        yield frame.sort_values("change_id").drop_duplicates("key_value", keep="last")


def _update_liveness_state(
    _: tuple, frames: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Update one key group's state from a micro-batch and yield its liveness transitions."""
    keys, change_ids, live_flags = state.getOption or ([], [], [])
    prev_state = dict(zip(keys, zip(change_ids, live_flags)))
    updates = {}
    for frame in frames:
        changes = zip(frame["change_id"].tolist(), frame["is_live"].tolist())
        for key, change in zip(frame["key_value"].tolist(), changes):
            if key not in prev_state or change[0] > prev_state[key][0]:
                updates[key] = max(change, updates.get(key, change))
    if updates:
        new_state = prev_state | updates
        state.update((list(new_state), *map(list, zip(*new_state.values()))))
    transitions = [
        (key, is_live, key not in prev_state)
        for key, (_, is_live) in updates.items()
        if key not in prev_state or is_live != prev_state[key][1]
    ]
    if transitions:
        yield pd.DataFrame(transitions, columns=["key_value", "is_live", "is_first"])
