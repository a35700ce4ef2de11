"""Pairs of species are added up seller by seller."""

from itertools import combinations

import pyarrow as pa

from tradelens.plans import species


def test_a_pair_counts_once_for_each_group(monkeypatch):
    sets = [("x", "abc"), ("x", "bcd"), ("x", "abc"), ("y", "ab"), ("z", "abcd"), ("z", "ad")]
    want = {}
    for group in "xyz":
        for pair in {p for g, s in sets if g == group for p in combinations(s, 2)}:
            want[pair] = want.get(pair, 0) + 1
    for at_once in (1, 4, 1000):
        monkeypatch.setattr(species, "PAIRS_AT_ONCE", at_once)
        batches = [pa.RecordBatch.from_pydict({"group": [g for g, _ in part], "s": [list(s) for _, s in part]}) for part in (sets[:2], sets[2:])]
        got = [tuple(r.values()) for b in species._groups_per_pair(iter(batches)) for r in b.to_pylist()]
        assert sorted(got) == sorted((*pair, n) for pair, n in want.items())
    assert list(species._groups_per_pair(iter([]))) == []
