"""Ranges that k rows share: every law of a right division, checked row by row."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from tableveil.plans import clinical, ranges
from tableveil.plans.ranges import in_ranges

from conftest import data_dir


def low(value):
    return (value is not None, value)


def check(rows, found, columns, k):
    """``rows`` and ``found`` by key; each found row has ranges and the size of its class."""
    assert rows.keys() == found.keys()
    classes = defaultdict(list)
    for key, row in found.items():
        bounds = tuple((row[f"{c}_from"], row[f"{c}_to"]) for c in columns)
        classes[bounds].append(rows[key])
        assert all(low(a) <= low(v) <= low(b) for v, (a, b) in zip(rows[key], bounds))
    assert all(found[key]["class_size"] == len(classes[tuple((r[f"{c}_from"], r[f"{c}_to"]) for c in columns)]) for key, r in found.items())
    for bounds, members in classes.items():
        assert len(members) >= min(k, len(rows))
        for i, (a, b) in enumerate(bounds):
            values = sorted((m[i] for m in members), key=low)
            assert (a, b) == (values[0], values[-1])
            counts, below = Counter(values), 0
            for value in sorted(counts, key=low):
                below += counts[value]
                assert below < k or len(members) - below < k, "could be cut further"
    for one, other in combinations(classes, 2):
        assert any(low(b1) < low(a2) or low(b2) < low(a1) for (a1, b1), (a2, b2) in zip(one, other))


@pytest.mark.parametrize("small", [ranges.SMALL, 20])
def test_division_is_right(spark, monkeypatch, small):
    monkeypatch.setattr(ranges, "SMALL", small)
    r = random.Random(5)
    rows = {i: (r.choice([None, *range(30)]), r.choice([None, "", "a", "B", "é"])) for i in range(300)}
    rows |= {1000 + i: (7, "a") for i in range(150)}
    df = spark.createDataFrame([(i, *v) for i, v in rows.items()], "id long, born int, place string").repartition(3)
    check(rows, {x.id: x.asDict() for x in in_ranges(df, "id", ["born", "place"], 5).collect()}, ["born", "place"], 5)


def test_few_rows_are_one_class(spark):
    df = spark.createDataFrame([(1, 5), (2, None)], "id long, born int")
    assert sorted(map(tuple, in_ranges(df, "id", ["born"], 5).collect())) == [(1, None, 5, 2), (2, None, 5, 2)]
    assert in_ranges(df.limit(0), "id", ["born"], 5).count() == 0


def test_patients(spark):
    folder, columns = data_dir("sf0.001"), ["birth_date", "zip5", "sex"]
    numbered = clinical.numbered(spark, folder, "patients").df.collect()
    found = {x.row_id: x.asDict() for x in clinical.release_patients_in_ranges(spark, folder).collect()}
    check({x.row_id: tuple(x[c] for c in columns) for x in numbered}, found, columns, 5)
