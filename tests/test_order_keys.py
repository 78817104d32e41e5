"""Order-keeping keys for growing sets of values."""

from __future__ import annotations

import random

from tableveil.operators.order_keys import issue_keys
from tableveil.plans import clinical
from tableveil.session import fresh_folder

from conftest import data_dir


def issue(spark, batches):
    path, states = f"{fresh_folder(spark, 'keys')}/keys", []
    for batch in batches:
        values = spark.createDataFrame([(v,) for v in batch], "v long").repartition(3)
        states.append({r.value: r.key for r in issue_keys(spark, path, values).collect()})
    return states


def test_new_keys_fit_between_old_ones(spark):
    r = random.Random(1)
    batches = [[r.randrange(300) for _ in range(n)] for n in (40, 60, 80)]
    batches += [[None, *batches[0]], [-5, -4, 5000]]
    states = issue(spark, batches)
    seen: set[int] = set()
    for batch, state, before in zip(batches, states, [{}, *states]):
        seen |= {v for v in batch if v is not None}
        assert set(state) == seen and before.items() <= state.items()
        ordered = [state[v] for v in sorted(state)]
        assert ordered == sorted(set(ordered))
    # Other values in the same order get the same keys.
    stretched = issue(spark, [[v and v**3 for v in b] for b in batches[:2]])[-1]
    assert {v: stretched[v**3] for v in states[1]} == states[1]


def test_keys_of_patients_by_year(spark):
    folder = data_dir("sf0.001")
    found = clinical.growing_order_keys(spark, folder).collect()
    visits = spark.read.parquet(f"{folder}/encounters.parquet").select("last_updated_date", "patient_id").collect()
    assert sorted((r.year, r.patient_id) for r in found) == sorted(
        {(v.last_updated_date.year, v.patient_id) for v in visits if v.patient_id is not None}
    )
    keys = dict(sorted({(r.patient_id, r.patient_key) for r in found}))
    assert len(keys) == len({r.patient_key for r in found}) and list(keys.values()) == sorted(keys.values())
