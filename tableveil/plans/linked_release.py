"""Release several related tables together so they still join after release.

* Patient and visit pseudonyms come from one dictionary per key over every
  table that carries it, so the same patient or visit has the same id
  everywhere.
* Every row of one patient moves by that patient's offset in every table.
  Tables without a patient column find it through the visit (the latest
  patient recorded for the visit); rows with no known patient move by their
  visit's offset, and rows with neither by their own.
"""

from __future__ import annotations

import copy
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableveil.operators.linked import shared_dictionary
from tableveil.plans.release import Rules, apply_rules, number_input
from tableveil.session import pin
from tableveil.sinks import write_table
from tableveil.sources.tables import TableCatalog

# What each clinical table releases: identifiers masked, dates shifted,
# direct identifiers and free text removed, money and measurements bucketed.
CLINICAL_RULES = {
    "patients": Rules(
        masked=["patient_id", "mrn"],
        shifted=["birth_date", "created_at"],
        bounds=(-30, 30),
        removed=["given_name", "family_name", "phone", "email", "national_id"],
    ),
    "encounters": Rules(
        masked=["encounter_id", "patient_id"],
        shifted=["admission_date", "discharge_date", "last_updated_date", "registered_at"],
        bounds=(-30, 30),
        removed=["race", "discharge_note"],
        buckets=[("age", 5), ("cost_encounter", 1000), ("total_charges", 500)],
    ),
    "charge_lines": Rules(
        masked=["encounter_id"],
        shifted=["service_at", "posted_on"],
        bounds=(-30, 30),
        removed=["payer"],
        buckets=[("amount", 100), ("unit_price", 25)],
    ),
    "observations": Rules(
        masked=["encounter_id", "patient_id"],
        shifted=["observed_at", "received_at"],
        bounds=(-30, 30),
        buckets=[("value", 5)],
    ),
}

PATIENT = "patient_id"
VISIT = "encounter_id"
_OWNER = "__tv_patient"


def release_together(
    catalog: TableCatalog,
    frames: dict[str, DataFrame],
    rules: dict[str, Rules],
    seed: str,
) -> DataFrame:
    """Write ``release.<table>_all`` and ``vault.<table>_all_mapping`` for every table; return their sizes."""
    spark = catalog.spark
    with_patient = [f for f in frames.values() if PATIENT in f.columns]
    with_visit = [f for f in frames.values() if VISIT in f.columns]
    dictionaries = {
        PATIENT: shared_dictionary(with_patient, PATIENT, keep_null=True),
        VISIT: shared_dictionary(with_visit, VISIT, keep_null=True),
    }
    # One patient per visit (pre-aggregated, one row per visit), whichever table knows it.
    known = [f.select(VISIT, PATIENT) for f in frames.values() if {VISIT, PATIENT} <= set(f.columns)]
    # Stored before it is joined, so that Spark can split the rows of a frequent visit among tasks.
    owner = pin(reduce(DataFrame.unionByName, known).groupBy(VISIT).agg(F.max(PATIENT).alias(_OWNER)))
    status = []
    for name, df in frames.items():
        r = copy.deepcopy(rules[name])
        n = number_input(df, "all", keep=[c for c in df.columns if c not in r.removed])
        numbered = n.df
        own = F.col(PATIENT) if PATIENT in df.columns else F.lit(None).cast("long")
        if VISIT in df.columns:
            # A row without a patient belongs to its visit's patient.
            numbered = numbered.join(owner, VISIT, "left").select(*n.df.columns, F.coalesce(own, F.col(_OWNER)).alias(_OWNER))
        elif PATIENT in df.columns:
            numbered = numbered.withColumn(_OWNER, own)
        else:
            numbered = numbered.withColumn(_OWNER, F.lit(None).cast("long"))
        visit = F.col(VISIT) if VISIT in df.columns else F.lit(None).cast("string")
        key = F.coalesce(
            F.concat(F.lit("patient:"), F.col(_OWNER).cast("string")),
            F.concat(F.lit("encounter:"), visit),
            F.col("row_id").cast("string"),
        )
        shared = {c: d for c, d in dictionaries.items() if c in r.masked}
        rel = apply_rules(
            n.df, r, seed=seed, rows=n.count, offset_key=key, dictionaries=shared,
            input_schema=df.schema, leading=n.leading, linked=numbered,
        )
        if rel.mapping is not None:
            write_table(rel.mapping, f"vault.{name}_all_mapping", catalog)
        write_table(rel.output, f"release.{name}_all", catalog)
        status.append((name, f"release.{name}_all", n.count, n.count * len(r.masked)))
    return spark.createDataFrame(
        status, "table_name string, output_table string, output_rows bigint, mapping_rows bigint"
    )
