"""Rule drafts for columns, learned from accepted policies."""

from __future__ import annotations

from tableveil.plans.policy import Policy
from tableveil.plans.suggest import suggest_rules, table_features


def _policy(table: str, **lists) -> Policy:
    return Policy.from_row({"table_name_input": table, **lists})


def test_columns_get_the_rule_of_their_name_or_of_similar_columns(spark):
    # Made-up tables: "a" has policies, "b" has none.
    rows = [(i, f"n{i}", i % 3, None) for i in range(300)]
    a = spark.createDataFrame(rows, "visit long, name string, ward int, empty string")
    b = spark.createDataFrame(rows, "visit long, label string, floor int, tags map<string,int>")
    policies = [
        _policy("a", columns_masked_but_relative=["visit"], columns_removed=["name"]),
        _policy("a", columns_masked_but_relative=["visit", "name"]),
        _policy("a", columns_removed=["name"]),
        _policy("elsewhere", columns_removed=["visit"]),
    ]
    found = {(r.table_name, r.column_name): r for r in suggest_rules(spark, {"a": a, "b": b}, policies).collect()}
    assert len(found) == 8
    verdicts = {k: (r.suggested_rule, r.basis, r.support, r.examples) for k, r in found.items()}
    assert verdicts["a", "visit"] == verdicts["b", "visit"] == ("mask", "name", 2, 3)
    assert verdicts["a", "name"] == ("remove", "name", 2, 3)
    assert verdicts["b", "label"] == ("remove", "profile", 2, 3)
    assert verdicts["a", "ward"][:2] == ("none", "name")
    assert verdicts["b", "floor"][0] == "none"


def test_features_of_full_empty_and_missing_columns(spark):
    df = spark.createDataFrame([(i, i % 4, None, {"k": i}) for i in range(1000)], "u long, f long, e string, m map<string,long>")
    features = {r.column_name: (r.type_family, r.distinct_band, r.null_share) for r in table_features("t", df).collect()}
    assert features == {
        "u": ("integer", "unique", 0.0), "f": ("integer", "few", 0.0), "e": ("text", "none", 1.0), "m": ("other", "unique", 0.0)
    }
    assert all(r.null_share is None for r in table_features("t", df.limit(0)).collect())
