"""Run stored policies: validate, read, release, write mapping then output.

Order of writes: the mapping first, then the released table, both replacing
what was there.  A finished released table therefore always has its mapping;
a stop between the two writes leaves a new mapping beside an old release, and
rerunning with the same seed and row order rewrites both identically.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tableveil.operators.numbering import Numbered
from tableveil.plans.policy import Policy, PolicyError, check_policy, policy_problems, validate_policy
from tableveil.plans.release import Release, number_input, release_table
from tableveil.session import pins_of_run
from tableveil.sinks import write_table
from tableveil.sources.tables import TableCatalog


@dataclass
class JobResult:
    policy_id: int | None
    status: str
    output_table: str | None = None
    output_rows: int | None = None
    mapping_rows: int | None = None
    reason: str | None = None
    release: Release | None = None


def load_policy(catalog: TableCatalog, policy_table: str, policy_id: int | None = None) -> Policy:
    """Read one stored policy (the table's only row, or the one with ``policy_id``)."""
    return Policy.from_table(catalog.read(policy_table), policy_id)


def refuse_shared_target(catalog: TableCatalog, policy: Policy) -> None:
    """Refuse a policy whose input, output and mapping are not stored in three different places.

    Names are resolved first: two spellings of a table, or a table and a path,
    may mean the same folder, and writing one would destroy the other.
    """
    places = {
        "input": catalog.stored_at(policy.table_name_input),
        "output": catalog.stored_at(policy.output_name, written=True),
        "mapping": catalog.stored_at(policy.mapping_name, written=True),
    }
    for a, b in (("input", "output"), ("input", "mapping"), ("output", "mapping")):
        one, other = f"{places[a]}/", f"{places[b]}/"
        if one.startswith(other) or other.startswith(one):
            raise PolicyError("same_table", f"{a} and {b} are stored in the same place, {places[a]}")


def run_policy(
    catalog: TableCatalog,
    policy: Policy,
    seed: str | None = None,
    order_by: str | list[str] | None = "all",
    sort_output: bool = False,
    keep_pins: bool = False,
    numbered: Numbered | None = None,
) -> JobResult:
    """De-identify the policy's input and write release and mapping.

    Raises ``PolicyError`` before reading any data row when the policy is
    refused.  Each write recomputes its rows from the pinned row ids and
    dictionaries (deterministic, and the mapping reads only the masked
    columns), so nothing is held in executor memory between the two writes.
    The pinned copies, which hold raw values, are deleted after both writes
    unless ``keep_pins`` is set (for audits that read ``release.paired``).
    ``numbered`` is the input if its rows have been numbered before.
    """
    validate_policy(policy, catalog.schema_of)
    refuse_shared_target(catalog, policy)
    df = catalog.read(policy.table_name_input)
    with pins_of_run(catalog.spark, keep=keep_pins):
        rel = release_table(df, policy, seed=seed, order_by=order_by, numbered=numbered)
        mapping_rows = None
        if rel.mapping is not None:
            write_table(rel.mapping, policy.mapping_name, catalog)
            mapping_rows = rel.rows * len(rel.dictionaries)
        write_table(rel.output, policy.output_name, catalog, sort_by="row_id" if sort_output else None)
    rows = rel.rows
    if not keep_pins:
        rel = None
    return JobResult(
        policy_id=policy.policy_id,
        status="written",
        output_table=policy.output_name,
        output_rows=rows,
        mapping_rows=mapping_rows,
        release=rel,
    )


def run(
    spark: SparkSession,
    policy_table: str,
    catalog: TableCatalog | None = None,
    policy_id: int | None = None,
    order_by: str | list[str] | None = None,
    seed: str | None = None,
) -> JobResult:
    """Read a stored policy, refuse it if invalid, de-identify its input and write both tables.

    ``order_by=None`` numbers rows in no stated order; pass ``'all'`` (every
    column) or key columns to make ids repeatable across runs.
    """
    catalog = catalog or TableCatalog(spark)
    return run_policy(catalog, load_policy(catalog, policy_table, policy_id), seed=seed, order_by=order_by)


BATCH_SCHEMA = T.StructType(
    [
        T.StructField("policy_id", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("output_table", T.StringType()),
        T.StructField("output_rows", T.LongType()),
        T.StructField("mapping_rows", T.LongType()),
    ]
)


def run_all_policies(
    spark: SparkSession,
    catalog: TableCatalog,
    policy_table: str,
    seed: str | None = None,
    order_by: str | list[str] | None = "all",
) -> DataFrame:
    """Run every stored policy in ``policy_id`` order; a refused one writes nothing.

    Returns one status row per policy.  One refusal does not stop the others.
    The rows of an input are numbered once for all its policies.
    """
    stored = catalog.read(policy_table).orderBy("policy_id").collect()  # the policy rows, not data
    policies = [Policy.from_row(row) for row in stored]
    results = []
    inputs: dict[str, Numbered] = {}
    with pins_of_run(spark):
        for policy in policies:
            try:
                validate_policy(policy, catalog.schema_of)
                refuse_shared_target(catalog, policy)
            except PolicyError:
                results.append((policy.policy_id, "refused", None, None, None))
                continue
            place = catalog.stored_at(policy.table_name_input)
            if place not in inputs:
                df = catalog.read(policy.table_name_input)
                others = [p for p in policies if p.table_name_input == policy.table_name_input and not check_policy(p, catalog.schema_of)]
                unused = set.intersection(*(set(p.removed) for p in others))
                inputs[place] = number_input(df, order_by, keep=[c for c in df.columns if c not in unused])
            r = run_policy(catalog, policy, seed=seed, order_by=order_by, numbered=inputs[place])
            results.append((policy.policy_id, "written", r.output_table, r.output_rows, r.mapping_rows))
            # A later policy may read what this one has written.
            for written in (policy.output_name, policy.mapping_name):
                inputs.pop(catalog.stored_at(written, written=True), None)
    return spark.createDataFrame(results, BATCH_SCHEMA)


def validation_report(spark: SparkSession, catalog: TableCatalog, policy_table: str) -> DataFrame:
    """One row per stored policy: accepted, or the first rule it breaks (reads schemas only)."""
    schema = T.StructType(
        [
            T.StructField("policy_id", T.LongType()),
            T.StructField("accepted", T.BooleanType()),
            T.StructField("reason", T.StringType()),
        ]
    )
    rows = []
    for row in catalog.read(policy_table).orderBy("policy_id").collect():
        policy = Policy.from_row(row)
        reason = check_policy(policy, catalog.schema_of)
        rows.append((policy.policy_id, reason is None, reason))
    return spark.createDataFrame(rows, schema)


def problem_list(spark: SparkSession, catalog: TableCatalog, policy_table: str) -> DataFrame:
    """One row for each thing wrong with a stored policy: its field and what in it (reads schemas only)."""
    rows = []
    for row in catalog.read(policy_table).orderBy("policy_id").collect():
        policy = Policy.from_row(row)
        rows += [(policy.policy_id, *problem) for problem in policy_problems(policy, catalog.schema_of)]
    return spark.createDataFrame(rows, "policy_id long, reason string, field string, item string")
