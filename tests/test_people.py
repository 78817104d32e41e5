"""Persons behind records, linkage attacks and erasure, on small rows against brute force."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tableveil import Policy, TableCatalog
from tableveil.plans import erasure
from tableveil.plans.erasure import StoredRelease, erase_people
from tableveil.plans.job import run_policy
from tableveil.plans.linkage import candidates_by_date
from tableveil.plans.persons import person_keys
from tableveil.session import fresh_folder


def test_persons_are_chains_of_shared_numbers(spark):
    # Made-up chart and national numbers.
    rows = [(30, " a1", None), (10, "A1 ", "n7"), (20, "b2", "N7"), (5, "", " "), (6, "", " "), (7, None, None), (8, "n7", None)]
    rows += [(100 + i, "common", f"x{i}") for i in range(40)]
    found = person_keys(spark.createDataFrame(rows, "id long, mrn string, nat string").repartition(5), "id", ["mrn", "nat"])
    keys = {r.id: (r.person_key, r.n_records) for r in found.collect()}
    assert keys == {5: (1, 1), 6: (2, 1), 7: (3, 1), 8: (4, 1)} | dict.fromkeys((10, 20, 30), (5, 3)) | {
        100 + i: (6, 40) for i in range(40)
    }
    assert person_keys(spark.createDataFrame([], "id long, mrn string"), "id", ["mrn"]).count() == 0


def test_candidates_equal_a_comparison_of_all_pairs(spark):
    r = random.Random(3)
    day = lambda: r.choice([None, dt.date(1980, 1, 1) + dt.timedelta(r.randrange(60))])
    make = lambda n: [(i, r.choice(["F", "M", "f", None]), r.choice(["1", "01", "1", "1"]), day()) for i in range(n)]
    people, released = make(150), make(200)
    schema = "id long, sex string, zip string, born date"
    found = candidates_by_date(
        spark.createDataFrame(people, schema), spark.createDataFrame(released, schema), "id", ["sex", "zip"], "born", 7
    )
    expected = {}
    for i, sex, place, born in people:
        if None not in (sex, place, born):
            n = sum(s == sex and z == place and b is not None and abs((b - born).days) <= 7 for _, s, z, b in released)
            expected[i] = (n, n == 1)
    assert {x.id: (x.n_candidates, x.singled_out) for x in found.collect()} == expected


@pytest.fixture
def released(spark):
    """Stays and their bills, released by two policies."""
    root = fresh_folder(spark, "erasure")
    stays = [(i, f"v{i}", i % 7 if i % 5 else None) for i in range(40)] + [(99, "v1", None), (98, "v1", 3)]
    bills = [(f"v{i % 45}", i) for i in range(90)]
    spark.createDataFrame(stays, "n long, visit string, person long").write.parquet(f"{root}/in/stays")
    spark.createDataFrame(bills, "visit string, amount long").write.parquet(f"{root}/in/bills")
    catalog = TableCatalog(spark, {"in": f"{root}/in"}, write_root=root)
    names = []
    for table, masked in (("stays", ["visit", "person"]), ("bills", ["visit"])):
        policy = Policy(f"in.{table}", f"out.{table}", f"map.{table}", columns_masked_but_relative=masked)
        run_policy(catalog, policy, seed="s")
        names.append(StoredRelease(policy.output_name, policy.mapping_name))
    visits = {v for _, v, p in stays if p == 1}
    left = sorted(n for n, v, _ in stays if v not in visits), sorted(a for v, a in bills if v not in visits)
    return catalog, names, left


def state(catalog, names):
    return [sorted(map(str, catalog.read(n).collect())) for r in names for n in (r.output, r.mapping)]


def test_erasure_keeps_all_other_rows_as_they_were(spark, released):
    catalog, names, (stays, bills) = released
    before = state(catalog, names)
    gone = spark.createDataFrame([("1",), ("1",), (None,), ("no such person",)], "person string")
    lost = erase_people(catalog, names, gone, "person", "visit")
    after = state(catalog, names)
    assert sorted(r.n for r in catalog.read("out.stays").collect()) == stays
    assert sorted(r.amount for r in catalog.read("out.bills").collect()) == bills
    assert lost == {"out.stays": 42 - len(stays), "out.bills": 90 - len(bills)}
    assert all(set(a) <= set(b) for a, b in zip(after, before))
    assert [len(a) for a in after] == [len(stays), 2 * len(stays), len(bills), len(bills)]
    assert set(erase_people(catalog, names, gone, "person", "visit").values()) == {0}
    assert state(catalog, names) == after


@pytest.mark.parametrize("writes", [0, 1, 2, 3])
def test_erasure_that_stopped_is_finished_by_another_run(spark, released, monkeypatch, writes):
    catalog, names, (stays, bills) = released
    gone, done, write = spark.createDataFrame([("1",)], "person string"), [], erasure.write_table

    def stopping(df, name, catalog):
        if len(done) == writes:
            raise RuntimeError("stopped")
        done.append(write(df, name, catalog))

    monkeypatch.setattr(erasure, "write_table", stopping)
    with pytest.raises(RuntimeError):
        erase_people(catalog, names, gone, "person", "visit")
    monkeypatch.undo()
    erase_people(catalog, names, gone, "person", "visit")
    assert [len(x) for x in state(catalog, names)] == [len(stays), 2 * len(stays), len(bills), len(bills)]
    assert sorted(r.amount for r in catalog.read("out.bills").collect()) == bills
