"""Test graphs for distinguishing packed shuffles from row-by-row shuffles."""

RINGS = [(v, (v * k + 1) % 50) for v in range(50) for k in (3, 7, 11)]
# Three-vertex paths: some vertices adopt a neighbor's label, and none is a hub.
TRIPLES = [(v, v + 1) for v in range(90) if v % 3 < 2]
