"""Brute-force reference implementations in plain Python, used to compute expected results."""

import hashlib
import itertools
import math
from collections import Counter, defaultdict


def clean_edges(edges):
    padded = [(*edge, None)[:3] for edge in edges]
    return [(a, b, 1.0 if w is None else w) for a, b, w in padded if None not in (a, b)]


def vertices(edges):
    return {endpoint for a, b, _ in clean_edges(edges) for endpoint in (a, b)}


def simple_pairs(edges):
    return {(min(a, b), max(a, b)) for a, b, _ in clean_edges(edges) if a != b}


def neighbors(pairs):
    adjacency = defaultdict(set)
    for a, b in pairs:
        adjacency[a].add(b)
        adjacency[b].add(a)
    return adjacency


def majority_signs(edges):
    net_votes = Counter()
    for a, b, weight in clean_edges(edges):
        net_votes[min(a, b), max(a, b)] += 1 if weight >= 0 else -1
    return {
        pair: votes > 0
        for pair, votes in net_votes.items()
        if votes and pair[0] != pair[1]
    }


def md5_rank(vertex, seed):
    return int(hashlib.md5(f"{seed}:{vertex}".encode()).hexdigest()[:13], 16) / 2**52


def murmur_rank(vertex, seed):
    def rotate_left(word, bits):
        return (word << bits | word >> 32 - bits) % 2**32

    text = f"{seed}:{vertex}"
    state = 0xF7CA7FD2
    for start in range(0, len(text), 2):
        block = text[start : start + 2]
        word = int.from_bytes(block.encode("utf-16-be"), "big")
        state ^= rotate_left(word * 0xCC9E2D51 % 2**32, 15) * 0x1B873593 % 2**32
        if len(block) == 2:
            state = (rotate_left(state, 13) * 5 + 0xE6546B64) % 2**32
    state ^= len(text)
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        state = (state ^ state >> shift) * factor % 2**32
    return state % 2**31 / (2**31 - 1)


def signed_cost(edges, labels):
    return sum(
        (weight >= 0) != (labels[a] == labels[b]) for a, b, weight in clean_edges(edges)
    )


def complete_cost(edges, labels):
    edge_pairs = simple_pairs(edges)
    all_pairs = itertools.combinations(sorted(labels), 2)
    return sum(((a, b) in edge_pairs) != (labels[a] == labels[b]) for a, b in all_pairs)


def sweep(edges, seed, width=2 / 13, rank=md5_rank):
    labels = {vertex: vertex for vertex in vertices(edges)}
    vertex_buckets = {vertex: int(rank(vertex, seed) / width) for vertex in labels}
    for bucket in range(math.ceil(1 / width)):
        votes = defaultdict(Counter)
        for a, b, weight in clean_edges(edges):
            if vertex_buckets[a] == bucket:
                votes[a][labels[b]] += 1 if weight >= 0 else -1
        best_labels = {
            src: max(sorted(label_votes), key=label_votes.get)
            for src, label_votes in votes.items()
            if max(label_votes.values()) >= 0
        }
        labels = {
            vertex: best_labels.get(label, label) for vertex, label in labels.items()
        }
    return labels


def best_sweep(edges, trials=5, seed=42, width=2 / 13, rank=md5_rank):
    runs = [sweep(edges, seed + trial, width, rank) for trial in range(trials)]
    return min(runs, key=lambda labels: signed_cost(edges, labels))


def multilevel(edges, seed=42, width=2 / 13):
    labels = {vertex: vertex for vertex in vertices(edges)}
    for level in itertools.count():
        coarse_edges = [
            (labels[a], labels[b], w)
            for a, b, w in clean_edges(edges)
            if labels[a] != labels[b]
        ]
        coarse_labels = sweep(coarse_edges, seed + level, width)
        new_labels = {
            vertex: coarse_labels.get(label, label) for vertex, label in labels.items()
        }
        if 100 * signed_cost(edges, new_labels) >= 99 * signed_cost(edges, labels):
            return labels
        labels = new_labels


def pivot_labels(edges, sort_key=lambda vertex: md5_rank(vertex, 42)):
    adjacency = neighbors((a, b) for a, b, weight in clean_edges(edges) if weight > 0)
    labels = {}
    for vertex in sorted(vertices(edges), key=lambda v: (sort_key(v), v)):
        if vertex not in labels:
            for member in adjacency[vertex] | {vertex}:
                labels.setdefault(member, vertex)
    return labels


def shortlist_pivot_labels(edges, max_candidates):
    order = sorted(vertices(edges), key=lambda v: (md5_rank(v, 42), v))
    adjacency = neighbors(simple_pairs(edges))
    labels, pivots = {}, set()
    for vertex in order:
        candidates = sorted(adjacency[vertex] | {vertex}, key=order.index)[
            :max_candidates
        ]
        eligible = [c for c in candidates if c == vertex or c in pivots]
        labels[vertex] = eligible[0] if eligible else vertex
        if eligible[:1] == [vertex]:
            pivots.add(vertex)
    return labels


def components(edges):
    adjacency = neighbors(simple_pairs(edges))
    labels = {}
    for start in sorted(vertices(edges)):
        stack = [start]
        while stack:
            if (vertex := stack.pop()) not in labels:
                labels[vertex] = start
                stack.extend(adjacency[vertex])
    return labels


def triangles(pairs):
    adjacency = neighbors(pairs)
    return [(a, b, c) for a, b in pairs for c in adjacency[a] & adjacency[b] if c > b]


def sides(triangle):
    return list(itertools.combinations(sorted(triangle), 2))


def find_improvable_vertices(edges, labels):
    """Return the vertices for which a single-vertex move would lower the complete cost."""
    adjacency = neighbors(simple_pairs(edges))
    sizes = Counter(labels.values())

    def has_improving_move(vertex):
        neighbor_counts = Counter(labels[neighbor] for neighbor in adjacency[vertex])
        current_label = labels[vertex]
        move_scores = [
            2 * n - sizes[label]
            for label, n in neighbor_counts.items()
            if label != current_label
        ]
        return max([0, *move_scores]) > 2 * neighbor_counts[current_label] - (
            sizes[current_label] - 1
        )

    return [vertex for vertex in labels if has_improving_move(vertex)]


def enumerate_clusterings(items):
    """Yield every clustering of a small list of items as ``{item: label}``."""
    if not items:
        yield {}
        return
    for tail_labels in enumerate_clusterings(items[1:]):
        for label in {*tail_labels.values(), items[0]}:
            yield {**tail_labels, items[0]: label}


def apply_changes(edges, changes):
    graph = clean_edges(edges)
    for _, a, b, weight, removed, *_ in sorted(changes, key=lambda c: (c[5], c[0])):
        graph = [edge for edge in graph if edge[:2] != (a, b)]
        graph += [] if removed else clean_edges([(a, b, weight)])
    return graph


def is_maximal_packing(selected, candidates, get_elements):
    used_elements = [element for row in selected for element in get_elements(row)]
    distinct_elements = set(used_elements)
    return (
        set(selected) <= set(candidates)
        and len(used_elements) == len(distinct_elements)
        and not any(
            distinct_elements.isdisjoint(get_elements(row)) for row in candidates
        )
    )


def area_under_curve(scores, ground_truth):
    positives = [score for pair, score in scores.items() if ground_truth[pair]]
    negatives = [score for pair, score in scores.items() if not ground_truth[pair]]
    return sum((p > n) + (p == n) / 2 for p in positives for n in negatives) / (
        len(positives) * len(negatives)
    )
