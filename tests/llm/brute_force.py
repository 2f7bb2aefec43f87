"""Brute-force reference implementations of the corpus operators."""

import hashlib
import math
import re
import struct
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, cycle


def lower(text):
    return (text or "").encode().lower().decode()


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(sequence, width):
    return [
        tuple(sequence[start : start + width])
        for start in range(len(sequence) - width + 1)
    ]


def groups(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def measures(text):
    """Return n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngram_counts = Counter(sliding_windows(tokens, 5))
    repeated = {
        start + i
        for start, w in enumerate(sliding_windows(tokens, 5))
        if ngram_counts[w] > 1
        for i in range(5)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len({*lines}),
        len(repeated),
    )


def remove_repeated_spans(texts, width):
    """Return each text's removed spans and remaining bytes."""
    encoded = [(text or "").encode() for text in texts]
    ngram_counts = Counter(
        raw[start : start + width]
        for raw in encoded
        for start in range(len(raw) - width + 1)
    )
    results = []
    for raw in encoded:
        removal_mask = bytearray(len(raw))
        for start in range(len(raw) - width + 1):
            if ngram_counts[raw[start : start + width]] > 1:
                removal_mask[start : start + width] = b"\1" * width
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        results.append(
            (
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(raw, removal_mask)
                    if not is_removed
                ),
            )
        )
    return results


def jaccard_components(docs, width=5, threshold_pct=80):
    """Return doc_id, distinct shingle count and component id for each (doc_id, text)."""
    token_lists = [words(lower(text)) for _, text in docs]
    shingle_sets = [
        set(sliding_windows(tokens, min(width, len(tokens)))) if tokens else set()
        for tokens in token_lists
    ]
    inverted_index = defaultdict(list)
    for doc_index, shingles in enumerate(shingle_sets):
        for shingle in shingles:
            inverted_index[shingle].append(doc_index)
    candidate_pairs = {
        pair
        for postings in set(map(tuple, inverted_index.values()))
        for pair in combinations(postings, 2)
    }
    edges = [
        (a, b)
        for a, b in candidate_pairs
        if 100 * len(shingle_sets[a] & shingle_sets[b])
        >= threshold_pct * len(shingle_sets[a] | shingle_sets[b])
    ]
    components = groups(range(len(docs)), edges)
    ids = [doc_id for doc_id, _ in docs]
    return [
        (
            ids[n],
            len(shingle_sets[n]),
            min({ids[m] for m in components[n]} - {None}, default=None),
        )
        for n in range(len(docs))
    ]


def edit_distance(a, b):
    previous_row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row = [i]
        for j, y in enumerate(b, 1):
            row.append(
                min(previous_row[j] + 1, row[-1] + 1, previous_row[j - 1] + (x != y))
            )
        previous_row = row
    return previous_row[-1]


def unigram_scores(texts, train_texts):
    """Return n_tokens, n_known, train_tokens and base_score for each text."""
    counts = Counter(
        token for text in train_texts for token in [*words(lower(text)), None]
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    counts_per_text = [
        [counts[token] for token in [*words(lower(text)), None]] for text in texts
    ]
    n_train_tokens = counts.total()
    return [
        (
            len(token_counts),
            sum(map(bool, token_counts)),
            n_train_tokens,
            sum(math.log10((c + 0.5) / smoothed_total) for c in token_counts),
        )
        for token_counts in counts_per_text
    ]


def measure_contamination(texts, benchmark_items, width=13):
    """Return n_words, n_hit and the sorted ids of matching benchmark items for each text."""

    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))

    inverted_index = defaultdict(set)
    for item_id, text in benchmark_items:
        if tokens := tokenize(text):
            for window in sliding_windows(tokens, min(width, len(tokens))):
                inverted_index[window].add(item_id)
    results = []
    widths = set(map(len, inverted_index))
    for tokens in map(tokenize, texts):
        matches = [
            (start, w)
            for n in widths
            for start, w in enumerate(sliding_windows(tokens, n))
            if w in inverted_index
        ]
        matched_positions = {
            start + i for start, window in matches for i in range(len(window))
        }
        ids = {
            str(item)
            for _, window in matches
            for item in inverted_index[window]
            if item is not None
        }
        results.append((len(tokens), len(matched_positions), sorted(ids)))
    return results


def targets(sizes, weights, ratio, max_copies):
    """Allocate words to sources by weight, iteratively redistributing any excess over their caps."""
    names = sorted(sizes, key=lambda name: (name is None, name))
    source_weights, capped = dict(zip(names, cycle(weights))), {}
    while True:
        remaining = Fraction(ratio) * sum(sizes.values()) - sum(capped.values())
        uncapped_weight = sum(
            source_weights[name] for name in names if name not in capped
        )
        shares = {
            name: remaining * source_weights[name] / uncapped_weight
            for name in names
            if name not in capped
        }
        newly_capped = {name: max_copies * sizes[name] for name in shares}
        newly_capped = {
            name: cap for name, cap in newly_capped.items() if shares[name] > cap
        }
        if not newly_capped:
            return {name: float(value) for name, value in (shares | capped).items()}
        capped |= newly_capped


def filter_finite_vectors(rows):
    """Keep the ``(vec_id, vector, ...)`` rows whose vector contains only finite values."""
    return [
        row
        for row in rows
        if row[1] is not None
        and all(x is not None and math.isfinite(x) for x in row[1])
    ]


def vector_codes(vectors, n_parts=8, n_centroids=16, n_iterations=6, scale=4096):
    """Product-quantize vectors (in id order) with k-means. Return codes, errors and codebooks."""
    scaled = [[math.floor(scale * x) for x in vector] for vector in vectors]
    subvector_dim = len(scaled[0]) // n_parts
    codes = [[] for _ in scaled]
    errors = [0] * len(scaled)
    codebooks = []

    def find_nearest_centroid(point, centroids):
        squared_distances = (
            sum((a - b) ** 2 for a, b in zip(point, centroid)) for centroid in centroids
        )
        return min(zip(squared_distances, range(len(centroids))))

    for start in range(0, n_parts * subvector_dim, subvector_dim):
        points = [vector[start : start + subvector_dim] for vector in scaled]
        centroids = points[:n_centroids]
        for _ in range(n_iterations):
            clusters = [[] for _ in centroids]
            for point in points:
                clusters[find_nearest_centroid(point, centroids)[1]].append(point)
            centroids = [
                (
                    [sum(values) // len(cluster) for values in zip(*cluster)]
                    if cluster
                    else centroid
                )
                for cluster, centroid in zip(clusters, centroids)
            ]
        for vector_index, point in enumerate(points):
            squared_distance, centroid_index = find_nearest_centroid(point, centroids)
            codes[vector_index].append(centroid_index)
            errors[vector_index] += squared_distance
        codebooks.append(centroids)
    return list(map(bytes, codes)), errors, codebooks


def split_mix(value):
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1)):
        value = (value ^ value >> shift) * factor % 2**64
    return value


def feistel_permute(index, size, key):
    """Apply an eight-round Feistel cipher, cycle-walking until the result is below ``size``."""
    modulus = next(2**bits for bits in range(1, 33) if 4**bits >= size)
    left, right = divmod(index, modulus)
    for round_key in struct.unpack("<8Q", hashlib.shake_256(key.encode()).digest(64)):
        left, right = right, left ^ split_mix((right + round_key) % 2**64) % modulus
    permuted = right * modulus + left
    return permuted if permuted < size else feistel_permute(permuted, size, key)


def apply_line_rules(text, boilerplate_phrases):
    """Return the (line index, rule) failures of a Latin-script text and whether it is kept."""

    def find_failed_rule(line):
        cleaned = re.sub("|".join(boilerplate_phrases), "", line.lower())
        if len(re.findall(r"\||\s>\s", line)) >= max(2, len(line) / 30):
            return "navigation"
        if 10 * len(cleaned.encode()) <= 9 * len(line.encode()):
            return "boilerplate"
        if len(re.findall("[!?#]{2,}", line)) >= max(2, len(line) / 30):
            return "noisy_punctuation"
        has_sentence_end = any(
            word.rstrip('"').endswith(tuple(".!?")) for word in line.split()
        )
        return None if has_sentence_end else "no_punctuation"

    lines = text.split("\n")
    failures = [
        (n, find_failed_rule(line))
        for n, line in enumerate(lines)
        if line.strip() and find_failed_rule(line)
    ]
    return failures, 10 * sum(len(lines[n]) for n, _ in failures) <= 3 * sum(
        map(len, lines)
    )


def pivotal_sample(candidates, rate):
    """Sample ``(doc_id, words, draw)`` rows by pivoting each against the last undecided row."""
    word_counts = {doc_id: size for doc_id, size, _ in candidates}
    allocations = {doc_id: rate * size for doc_id, size in word_counts.items()}
    pivot_id = candidates[0][0]
    for candidate_id, _, draw in candidates[1:]:
        max_increase = min(
            word_counts[pivot_id] - allocations[pivot_id], allocations[candidate_id]
        )
        max_decrease = min(
            word_counts[candidate_id] - allocations[candidate_id], allocations[pivot_id]
        )
        delta = (
            max_increase
            if draw < max_decrease / (max_increase + max_decrease)
            else -max_decrease
        )
        allocations[pivot_id] += delta
        allocations[candidate_id] -= delta
        if allocations[pivot_id] in (0, word_counts[pivot_id]):
            pivot_id = candidate_id
    return sorted(
        doc_id
        for doc_id, allocation in allocations.items()
        if 2 * allocation >= word_counts[doc_id]
    )
