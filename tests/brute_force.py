"""Brute-force reference implementations of leaves, bin packing and range membership."""

from collections import Counter, defaultdict
from os.path import commonprefix


def prefix_weights(weighted_keys):
    weights = Counter()
    for key, weight in weighted_keys:
        for length in range(len(key) + 1):
            weights[key[:length]] += weight
    return weights


def leaves(weighted_keys, target):
    """Return ``(min_key, max_key, n_rows, weight)`` per leaf, in key order."""
    weights = prefix_weights(weighted_keys)
    members = defaultdict(list)
    for key, weight in weighted_keys:
        candidate_prefixes = (
            key[:n] for n in range(len(key) + 1) if weights[key[:n]] <= target
        )
        members[next(candidate_prefixes, ("alone", key))].append((key, key, 1, weight))
    return sorted(merged(group) for group in members.values())


def merged(spans):
    min_keys, max_keys, counts, weights = zip(*spans)
    return min(min_keys), max(max_keys), sum(counts), sum(weights)


def next_fit(weights, target):
    """Return the partition id for each weight, using next-fit bin packing."""
    partition_ids = []
    partition_id = 0
    partition_weight = 0
    for weight in weights:
        if partition_ids and partition_weight + weight > target:
            partition_id = partition_id + 1
            partition_weight = 0
        partition_weight += weight
        partition_ids.append(partition_id)
    return partition_ids


def plan(weighted_keys, n_tasks):
    """Return ``(partition_id, min_key, max_key, n_rows, weight)`` per partition."""
    target = max(1, sum(weight for _, weight in weighted_keys) // n_tasks)
    sorted_leaves = leaves(weighted_keys, target)
    partitions = defaultdict(list)
    for partition_id, leaf in zip(
        next_fit([leaf[3] for leaf in sorted_leaves], target), sorted_leaves
    ):
        partitions[partition_id].append(leaf)
    return [
        (partition_id, *merged(spans)) for partition_id, spans in partitions.items()
    ]


def heavy_prefixes(keys, target):
    """Return ``(prefix, n_rows, depth, own_rows)`` per heavy branching or terminal trie node."""
    weights = prefix_weights([(key, 1) for key in keys])
    prefixes = sorted(
        prefix
        for prefix, weight in weights.items()
        if weight > target
        and commonprefix([k for k in keys if k.startswith(prefix)]) == prefix
    )
    own_rows = Counter(
        max(filter(key.startswith, prefixes), default=None) for key in keys
    )
    return [
        (p, weights[p], sum(map(p.startswith, prefixes)) - 1, own_rows[p])
        for p in prefixes
    ]


def holds(key, lo, hi):
    return key is not None and (lo is None or lo <= key) and (hi is None or key < hi)
