"""A mapping under one key for each person."""

from __future__ import annotations

from tableveil import TableCatalog
from tableveil.plans.sealed_mapping import delete_keys, read_sealed, seal_mapping
from tableveil.session import fresh_folder


def test_deleted_keys_make_only_their_entries_unreadable(spark):
    root = fresh_folder(spark, "sealed")
    catalog = TableCatalog(spark, write_root=root)
    people = [None, "7", "8", "7", None]
    entries = [(i, "person", p, f"p{i}") for i, p in enumerate(people)]
    entries += [(i, "visit", v, f"v{i}") for i, v in enumerate(["a", "", None, "=x", "ü" * 900])]
    spark.createDataFrame(entries, "row_id long, column_name string, original_value string, de_id_value string").write.parquet(f"{root}/m/all")
    seal_mapping(catalog, "m.all", "person", "m.sealed", "k.keys")
    read = lambda: sorted(map(tuple, read_sealed(catalog, "m.sealed", "k.keys").collect()), key=str)
    assert read() == sorted(((r, c, o, d, True) for r, c, o, d in entries), key=str)
    stored = catalog.read("m.sealed").collect()
    assert not any(b"=x" in bytes(r.sealed_value) for r in stored) and "original_value" not in stored[0]
    gone = spark.createDataFrame([("7",), ("9",)], "person string")
    for _ in range(2):
        delete_keys(catalog, "k.keys", gone)
        lost = {i for i, p in enumerate(people) if p == "7"}
        assert read() == sorted(((r, c, None if r in lost else o, d, r not in lost) for r, c, o, d in entries), key=str)
        assert sorted(catalog.read("m.sealed").collect(), key=str) == sorted(stored, key=str)
    assert {r.person for r in catalog.read("k.keys").collect()} == {None, "8"}
