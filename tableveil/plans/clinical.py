"""Jobs over a folder of clinical tables (encounters, patients, charge_lines, ...).

Each job takes the Spark session and the folder holding the tables as
``<name>.parquet``; the stored policies are the ``deid_policies`` table, and
policy table names ``clinical.X`` mean table X of that folder.  Jobs that write
put their tables in a fresh folder under the session's workspace
(``spark.tableveil.workspace``, or beside ``spark.checkpoint.dir``) and return
what they read back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableveil.functions.draws import day_offset as _day_offset
from tableveil.functions.draws import uniform_draw
from tableveil.functions.rules import shift_value
from tableveil.operators.current_state import current_rows
from tableveil.operators.linked import keyed_offset, shared_dictionary, stored_dictionary
from tableveil.operators.order_keys import issue_keys
from tableveil.operators.pseudonymize import lookup
from tableveil.plans import audits, linkage, linked_release, persons, privacy, profiling, ranges, suggest, upsert
from tableveil.plans.job import load_policy, problem_list, run_all_policies, run_policy, validation_report
from tableveil.plans.policy import POLICY_TABLE_SCHEMA, Policy, check_policy, plan_rows, validate_policy
from tableveil.plans.release import Rules, apply_rules, number_input, release_table
from tableveil.session import fresh_folder, pins_of_run
from tableveil.sinks import write_csv, write_table
from tableveil.sources import csv_intake
from tableveil.streaming import intake, observations, runner
from tableveil.sources.tables import TableCatalog

POLICIES = "clinical.deid_policies"
DEMO_SEED = "demo"


def clinical_catalog(spark: SparkSession, tables_dir: str, label: str) -> TableCatalog:
    """Catalog reading ``clinical.X`` from ``tables_dir`` and writing under a fresh folder."""
    return TableCatalog(spark, {"clinical": tables_dir}, write_root=fresh_folder(spark, label))


def run_stored_policy(
    spark: SparkSession, tables_dir: str, policy_id: int, label: str, sort_output=False, keep_pins=False
):
    """Run one stored policy with the demo seed and rows ordered by all columns."""
    catalog = clinical_catalog(spark, tables_dir, label)
    policy = load_policy(catalog, POLICIES, policy_id)
    result = run_policy(catalog, policy, seed=DEMO_SEED, order_by="all", sort_output=sort_output, keep_pins=keep_pins)
    return catalog, policy, result


def policy_job_encounters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Release encounters under stored policy 101; returns the written release."""
    catalog, policy, _ = run_stored_policy(spark, tables_dir, 101, "encounters-release")
    return catalog.read(policy.output_name)


# ---------------------------------------------------------------------------
# Reading and numbering
# ---------------------------------------------------------------------------


def read_clinical(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """Table ``clinical.<table>``, every row and column as stored."""
    return TableCatalog(spark, {"clinical": tables_dir}).read(f"clinical.{table}")


def numbered(spark: SparkSession, tables_dir: str, table: str, keep: list[str] | None = None):
    """The table numbered 1..N in ascending order of all its columns (NULL first), pinned.

    ``keep`` names the columns that are needed later; the others only order the rows.
    """
    return number_input(read_clinical(spark, tables_dir, table), "all", keep=keep)


def table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encounters read by catalog name (and checked equal in shape to a read by path)."""
    catalog = TableCatalog(spark, {"clinical": tables_dir})
    by_name = catalog.read("clinical.encounters")
    by_path = catalog.read(f"{tables_dir.rstrip('/')}/encounters.parquet")
    if by_name.schema != by_path.schema:
        raise AssertionError("catalog and path reads disagree")
    return by_name


def row_numbering_ordered(spark: SparkSession, tables_dir: str) -> DataFrame:
    return numbered(spark, tables_dir, "encounters").df


def row_numbering_any_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encounters numbered 1..N in scan order: no shuffle, no sort, ids pinned."""
    return number_input(read_clinical(spark, tables_dir, "encounters"), None).df


def day_offset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One offset per numbered encounter row, bounds [20, -5], seed 'demo'."""
    ids = number_input(read_clinical(spark, tables_dir, "encounters"), None, keep=[]).df
    return ids.select("row_id", _day_offset(uniform_draw(DEMO_SEED, F.col("row_id")), 20, -5).alias("offset_days"))


# ---------------------------------------------------------------------------
# Single rules on numbered tables
# ---------------------------------------------------------------------------


def _apply(spark, tables_dir, table, rules: Rules, seed=DEMO_SEED, whole=False):
    """Apply rules to a numbered table; the columns that no rule names are left out unless ``whole``."""
    named = [*rules.masked, *rules.shifted, *rules.removed, *(c for c, _ in rules.buckets)]
    n = numbered(spark, tables_dir, table, keep=None if whole else named)
    return apply_rules(n.df, rules, seed=seed, rows=n.count)


def _masked_column(spark, tables_dir, column):
    rel = _apply(spark, tables_dir, "encounters", Rules(masked=[column]))
    return rel.output.select("row_id", column)


def pseudonymize_string(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _masked_column(spark, tables_dir, "encounter_id")


def pseudonymize_long_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _masked_column(spark, tables_dir, "patient_id")


def pseudonymize_double(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _masked_column(spark, tables_dir, "cost_encounter")


def pseudonymize_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _masked_column(spark, tables_dir, "admission_date")


def mapping_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mapping rows of masking patient_id and encounter_id on numbered encounters."""
    return _apply(spark, tables_dir, "encounters", Rules(masked=["patient_id", "encounter_id"])).mapping


def shift_dates_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    cols = ["admission_date", "discharge_date", "last_updated_date"]
    rel = _apply(spark, tables_dir, "encounters", Rules(shifted=cols, bounds=(-15, 15)))
    return rel.output.select("row_id", *cols)


def shift_dates_datetime(spark: SparkSession, tables_dir: str) -> DataFrame:
    cols = ["service_at", "posted_on"]
    rel = _apply(spark, tables_dir, "charge_lines", Rules(shifted=cols, bounds=(-10, 10)))
    return rel.output.select("row_id", *cols)


def shift_dates_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    cols = ["observed_at", "received_at"]
    rel = _apply(spark, tables_dir, "observations", Rules(shifted=cols, bounds=(-7, 7)))
    return rel.output.select("row_id", *cols)


def shift_dates_mixed(spark: SparkSession, tables_dir: str) -> DataFrame:
    cols = ["admission_date", "discharge_date", "registered_at"]
    rel = _apply(spark, tables_dir, "encounters", Rules(shifted=cols, bounds=(-30, 30)))
    return rel.output.select("row_id", *cols)


def suppress_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    rules = Rules(removed=["race", "discharge_note", "diagnosis_codes"])
    return _apply(spark, tables_dir, "encounters", rules, whole=True).output


def bucket_integer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _apply(spark, tables_dir, "encounters", Rules(buckets=[("age", 5)])).output.select("row_id", "age")


def bucket_double(spark: SparkSession, tables_dir: str) -> DataFrame:
    rel = _apply(spark, tables_dir, "encounters", Rules(buckets=[("cost_encounter", 1000)]))
    return rel.output.select("row_id", "cost_encounter")


def bucket_decimal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact decimal buckets: encounters.total_charges by 500, charge_lines.amount by 100."""
    parts = []
    for table, column, width in (("encounters", "total_charges", 500), ("charge_lines", "amount", 100)):
        rel = _apply(spark, tables_dir, table, Rules(buckets=[(column, width)]))
        parts.append(rel.output.select(F.lit(table).alias("source"), "row_id", F.col(column).alias("bucketed")))
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------------------
# Stored policies
# ---------------------------------------------------------------------------


def _policy(spark, tables_dir, policy_id) -> tuple[TableCatalog, Policy]:
    catalog = TableCatalog(spark, {"clinical": tables_dir})
    return catalog, load_policy(catalog, POLICIES, policy_id)


def policy_dry_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule, parameters and released type per encounters column under policy 101 (schemas only)."""
    catalog, policy = _policy(spark, tables_dir, 101)
    schema = validate_policy(policy, catalog.schema_of)
    return spark.createDataFrame(
        plan_rows(policy, schema),
        "position int, column_name string, in_type string, rule string, width bigint, lo int, hi int, out_type string",
    )


def policy_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation_report(spark, TableCatalog(spark, {"clinical": tables_dir}), POLICIES)


def policy_job_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    catalog = clinical_catalog(spark, tables_dir, "batch")
    return run_all_policies(spark, catalog, POLICIES, seed=DEMO_SEED, order_by="all")


def _run_and_read(spark, tables_dir, policy_id, label):
    catalog, policy, _ = run_stored_policy(spark, tables_dir, policy_id, label)
    return catalog.read(policy.output_name)


def policy_job_default_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run_and_read(spark, tables_dir, 102, "default-names")


def policy_job_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run_and_read(spark, tables_dir, 103, "patients")


def policy_job_charge_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run_and_read(spark, tables_dir, 104, "charge-lines")


def policy_job_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run_and_read(spark, tables_dir, 105, "observations")


def policy_job_blank_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run_and_read(spark, tables_dir, 107, "blank-names")


def policy_job_fixed_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run_and_read(spark, tables_dir, 108, "fixed-shift")


def policy_job_empty_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run_and_read(spark, tables_dir, 109, "empty-bounds")


def pseudonymize_many_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run_and_read(spark, tables_dir, 110, "many-columns")


def policy_job_rerun(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Policy 101 stopped after its mapping write, then run again twice; the release read back."""
    catalog = clinical_catalog(spark, tables_dir, "rerun")
    policy = load_policy(catalog, POLICIES, 101)
    validate_policy(policy, catalog.schema_of)
    with pins_of_run(spark):
        first = release_table(catalog.read(policy.table_name_input), policy, seed=DEMO_SEED, order_by="all")
        write_table(first.mapping, policy.mapping_name, catalog)  # the run stops here
    run_policy(catalog, policy, seed=DEMO_SEED, order_by="all")
    run_policy(catalog, policy, seed=DEMO_SEED, order_by="all")
    return catalog.read(policy.output_name)


def write_mapping_conditional(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Policy 107 (four masks) then policy 106 (none) in one catalog; the mapping read back."""
    catalog = clinical_catalog(spark, tables_dir, "mapping-conditional")
    for pid in (107, 106):
        run_policy(catalog, load_policy(catalog, POLICIES, pid), seed=DEMO_SEED, order_by="all")
    return catalog.read(load_policy(catalog, POLICIES, 107).mapping_name)


def ordered_output(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Policy 101 written sorted by row_id; returned in that order."""
    catalog, policy, _ = run_stored_policy(spark, tables_dir, 101, "ordered", sort_output=True)
    return catalog.read(policy.output_name).orderBy("row_id")


def write_output_replace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suppressed patients written twice to one target; the target holds them once."""
    catalog = clinical_catalog(spark, tables_dir, "replace")
    rules = Rules(removed=["given_name", "family_name", "phone", "email", "national_id"])
    out = _apply(spark, tables_dir, "patients", rules, whole=True).output
    for _ in range(2):
        write_table(out, "release.patients_suppressed", catalog)
    return catalog.read("release.patients_suppressed")


def write_output_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Policy 101's release exported as a headed CSV folder; the folder read back as text."""
    catalog, policy, _ = run_stored_policy(spark, tables_dir, 101, "csv-export")
    released = catalog.read(policy.output_name)
    flat = released.withColumn("diagnosis_codes", F.array_join("diagnosis_codes", ";"))
    path = catalog.write_path("release.encounters_deid_csv")
    write_csv(flat, path)
    return spark.read.option("header", True).csv(path)


# ---------------------------------------------------------------------------
# Policy 101 and what is built on its release
# ---------------------------------------------------------------------------


def _release_101(spark, tables_dir, label):
    """Run policy 101, writing release and mapping."""
    return run_stored_policy(spark, tables_dir, 101, label)


def _audited_101(spark, tables_dir, label):
    """Run policy 101; return it with the written release beside the originals it came from."""
    catalog, policy, result = run_stored_policy(spark, tables_dir, 101, label, keep_pins=True)
    return policy, audits.with_written(result.release.paired, catalog.read(policy.output_name))


def _quasi_identifiers() -> dict:
    return {
        "facility": F.col("facility"),
        "age": F.col("age"),
        "drg": F.col("drg"),
        "admission_month": F.date_format("admission_date", "yyyy-MM"),
    }


def quasi_identifier_class_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    catalog, policy, _ = _release_101(spark, tables_dir, "qi-classes")
    return privacy.class_sizes(catalog.read(policy.output_name), _quasi_identifiers())


def k_anonymity_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    catalog, policy, _ = _release_101(spark, tables_dir, "k-anonymity")
    return privacy.small_class_rows(catalog.read(policy.output_name), _quasi_identifiers(), k=5)


def shift_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    policy, paired = _audited_101(spark, tables_dir, "shift-audit")
    lo, hi = policy.bounds
    return audits.shift_audit(paired, lo, hi, "admission_date", ["discharge_date"], ["registered_at"])


def bucket_error_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    policy, paired = _audited_101(spark, tables_dir, "bucket-audit")
    return audits.bucket_error_audit(paired, policy.buckets)


def masking_consistency_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    policy, paired = _audited_101(spark, tables_dir, "mask-audit")
    return audits.masking_consistency(paired, policy.masked)


def release_utility_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    policy, paired = _audited_101(spark, tables_dir, "utility")
    return audits.utility_report(paired, ["age", "cost_encounter", "admission_date", "discharge_date"])


def date_leak_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    policy, paired = _audited_101(spark, tables_dir, "date-leak")
    return audits.date_leak(paired, policy.shifted, ["last_updated_date"])


def reidentify_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Released rows with their original patient and visit numbers, from the written mapping."""
    catalog, policy, _ = _release_101(spark, tables_dir, "reidentify")
    released = catalog.read(policy.output_name)
    mapping = catalog.read(policy.mapping_name)
    originals = mapping.groupBy("row_id").agg(
        F.max(F.when(F.col("column_name") == "patient_id", F.col("original_value"))).alias("p"),
        F.max(F.when(F.col("column_name") == "encounter_id", F.col("original_value"))).alias("e"),
    )
    return released.join(originals, "row_id", "left").select(
        "row_id",
        F.col("patient_id").alias("patient_key"),
        F.col("encounter_id").alias("encounter_key"),
        F.col("p").cast("long").alias("original_patient_id"),
        F.col("e").alias("original_encounter_id"),
    )


def mapping_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The written mapping reduced to one entry per (column, original value)."""
    catalog, policy, _ = _release_101(spark, tables_dir, "dictionary")
    mapping = catalog.read(policy.mapping_name)
    return mapping.groupBy("column_name", "original_value").agg(
        F.min("de_id_value").alias("de_id_value"), F.count(F.lit(1)).alias("n_rows")
    )


def encounter_pseudonym_by_facility(spark: SparkSession, tables_dir: str) -> DataFrame:
    catalog, policy, _ = _release_101(spark, tables_dir, "by-facility")
    released = catalog.read(policy.output_name)
    return released.groupBy("facility", "patient_id").agg(
        F.count(F.lit(1)).alias("n_stays"),
        F.countDistinct("encounter_id").alias("n_visits"),
        F.min("admission_date").alias("first_admission"),
    )


def release_sample_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """About one percent of policy 101's release, chosen by row id and a sample seed."""
    catalog, policy, _ = _release_101(spark, tables_dir, "sample")
    return privacy.sample_rows(catalog.read(policy.output_name), 0.01, seed="review-sample")


def deidentify_current_encounters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest version per visit written as a table, then released under policy 101's rules."""
    catalog = clinical_catalog(spark, tables_dir, "current")
    stored = load_policy(catalog, POLICIES, 101)
    current = current_rows(catalog.read("clinical.encounters"), "encounter_id", "last_updated_date")
    write_table(current, "clinical.encounters_current", catalog)
    policy = Policy(
        table_name_input="clinical.encounters_current",
        table_name_output="release.encounters_current_deid",
        table_name_output_mapping="vault.encounters_current_deid_mapping",
        columns_masked_but_relative=stored.columns_masked_but_relative,
        columns_dates_moved_in_tandem=stored.columns_dates_moved_in_tandem,
        scale_date_movement=stored.scale_date_movement,
        columns_removed=stored.columns_removed,
        columns_bucketed=stored.columns_bucketed,
    )
    run_policy(catalog, policy, seed=DEMO_SEED, order_by="all")
    return catalog.read(policy.output_name)


def release_encounter_costs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encounter costs with facility type; patients and visits masked, dates shifted, costs bucketed."""
    enc = read_clinical(spark, tables_dir, "encounters")
    fac = read_clinical(spark, tables_dir, "facilities").select(
        F.col("facility_id"), F.col("facility_type")
    )
    if fac.count() <= 100_000:  # a site list; broadcast only under this checked bound
        fac = F.broadcast(fac)
    src = enc.join(fac, enc["facility"] == fac["facility_id"], "inner").select(
        "patient_id", "encounter_id", "admission_date", "discharge_date", "facility_type", "drg", "age", "cost_encounter"
    )
    n = number_input(src, "all")
    rules = Rules(
        masked=["patient_id", "encounter_id"],
        shifted=["admission_date", "discharge_date"],
        bounds=(-15, 15),
        buckets=[("age", 10), ("cost_encounter", 1000)],
    )
    return apply_rules(n.df, rules, seed=DEMO_SEED, rows=n.count).output


# ---------------------------------------------------------------------------
# Several tables released together
# ---------------------------------------------------------------------------


def consistent_patient_pseudonyms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One patient dictionary over patients, encounters and observations; keys per source row."""
    catalog = clinical_catalog(spark, tables_dir, "shared-patients")
    tables = ["patients", "encounters", "observations"]
    frames = {t: read_clinical(spark, tables_dir, t) for t in tables}
    dictionary = shared_dictionary(list(frames.values()), "patient_id")
    write_table(
        dictionary.values.select(
            F.lit("patient_id").alias("column_name"),
            F.col("__tv_value").cast("string").alias("original_value"),
            F.col("__tv_id").cast("string").alias("de_id_value"),
        ),
        "vault.patient_id_shared_mapping",
        catalog,
    )
    parts = []
    for t in tables:
        n = number_input(frames[t], "all", id_col="src_row_id", keep=["patient_id"]).df
        keyed = lookup(n, dictionary, "patient_id", "patient_key", salt_key=F.xxhash64("src_row_id"))
        parts.append(keyed.select(F.lit(t).alias("source"), "src_row_id", "patient_key"))
    return reduce(DataFrame.unionByName, parts)


def per_patient_date_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All dates of one patient moved by the patient's offset; rows without a patient by their own."""
    cols = ["admission_date", "discharge_date", "last_updated_date", "registered_at"]
    n = numbered(spark, tables_dir, "encounters", keep=["patient_id", *cols]).df
    d = keyed_offset(DEMO_SEED, "patient", F.col("patient_id"), -30, 30, fallback=F.col("row_id"))
    types = {f.name: f.dataType for f in n.schema.fields}
    return n.select("row_id", "patient_id", *[shift_value(F.col(c), types[c], d).alias(c) for c in cols])


def encounter_family_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One offset per visit for the stay, its charge lines and its observations."""
    first_day = {
        "encounters": ("admission_date", F.col("admission_date")),
        "charge_lines": ("service_at", F.to_date("service_at")),
        "observations": ("observed_at", audits.utc_date(F.col("observed_at"))),
    }
    parts = []
    for t, (source, day) in first_day.items():
        keep = ["encounter_id", source]
        n = number_input(read_clinical(spark, tables_dir, t), "all", id_col="src_row_id", keep=keep).df
        d = keyed_offset(DEMO_SEED, "encounter", F.col("encounter_id"), -15, 15)
        parts.append(
            n.select(
                F.lit(t).alias("source"),
                "src_row_id",
                "encounter_id",
                d.alias("offset_days"),
                F.date_add(day, d).alias("shifted_day"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------------------
# Profiles and estimates
# ---------------------------------------------------------------------------


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.column_profile(read_clinical(spark, tables_dir, "encounters"))


def approx_distinct_per_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    enc = read_clinical(spark, tables_dir, "encounters")
    scalar = [f.name for f in enc.schema.fields if not isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType))]
    return profiling.approx_distinct(enc, scalar)


def approx_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    enc = read_clinical(spark, tables_dir, "encounters")
    return profiling.approx_quantiles(enc, ["age", "cost_encounter"], [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99])


def heavy_hitter_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    enc = read_clinical(spark, tables_dir, "encounters")
    return profiling.heavy_hitters(enc, ["patient_id", "facility", "drg", "race"], share=0.0075)


def generalize_until_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    enc = read_clinical(spark, tables_dir, "encounters")
    steps = privacy.generalization_steps(
        enc,
        "age",
        [5, 10, 20, 40, 80, 160],
        {"facility": F.col("facility"), "admission_year": F.year("admission_date")},
        k=5,
    )
    return spark.createDataFrame(steps, "width bigint, n_classes bigint, min_class_size bigint, chosen boolean")


def late_observations_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    obs = read_clinical(spark, tables_dir, "observations")
    return profiling.late_arrivals(obs, audits.utc_date(F.col("observed_at")), "code", "observed_at", "received_at", 24.0)


# ---------------------------------------------------------------------------
# Raw CSV exports
# ---------------------------------------------------------------------------


def csv_load_encounters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of every good export line; bad lines written to a quarantine table."""
    catalog = clinical_catalog(spark, tables_dir, "csv-load")
    judged = csv_intake.judge_once(read_clinical(spark, tables_dir, "intake_lines"))
    write_table(csv_intake.bad_lines(judged), "intake.quarantine", catalog)
    write_table(csv_intake.good_rows(judged), "intake.encounters", catalog)
    judged.unpersist()
    return catalog.read("intake.encounters")


def csv_load_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export file: accepted whole or refused whole; rows of accepted files written."""
    catalog = clinical_catalog(spark, tables_dir, "csv-strict")
    judged = csv_intake.judge_once(read_clinical(spark, tables_dir, "intake_lines"))
    write_table(csv_intake.strict_rows(judged), "intake.encounters_strict", catalog)
    write_table(csv_intake.strict_file_status(judged), "intake.file_status", catalog)
    judged.unpersist()
    return catalog.read("intake.file_status")


# The policy the intake job applies to loaded exports.
INTAKE_POLICY = {
    "table_name_input": "intake.encounters",
    "table_name_output": "release.intake_encounters_deid",
    "table_name_output_mapping": "vault.intake_encounters_deid_mapping",
    "columns_masked_but_relative": ["patient_id", "encounter_id"],
    "columns_dates_moved_in_tandem": ["admission_date", "discharge_date"],
    "scale_date_movement": [-30, 30],
    "columns_removed": ["race"],
    "columns_bucketed": ["age", "5", "cost_encounter", "1000"],
}


def csv_intake_deidentify(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load exports, store the intake policy as a one-row table, and release the loaded rows."""
    catalog = clinical_catalog(spark, tables_dir, "csv-intake")
    judged = csv_intake.judge_once(read_clinical(spark, tables_dir, "intake_lines"))
    write_table(csv_intake.bad_lines(judged), "intake.quarantine", catalog)
    write_table(csv_intake.good_rows(judged).drop("source_file", "source_line"), "intake.encounters", catalog)
    judged.unpersist()
    stored = spark.createDataFrame([INTAKE_POLICY], POLICY_TABLE_SCHEMA)
    write_table(stored, "intake.deid_policy", catalog)
    policy = load_policy(catalog, "intake.deid_policy")
    run_policy(catalog, policy, seed=DEMO_SEED, order_by="all")
    return catalog.read(policy.output_name)


# ---------------------------------------------------------------------------
# Streams
# ---------------------------------------------------------------------------


def _feed(spark: SparkSession, tables_dir: str, table: str, label: str) -> tuple[DataFrame, str]:
    """A table as a stream, and the folder for what the named job makes of it."""
    catalog = TableCatalog(spark, {"clinical": tables_dir})
    path, schema = catalog.path_of(f"clinical.{table}"), catalog.read(f"clinical.{table}").schema
    return observations.read_table_feed(spark, path, schema), runner.feed_folder(spark, label, path)


def stream_dedupe_resent_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The vitals feed streamed with resent copies dropped; the appended output read back."""
    runner.prefer_rocksdb(spark)
    feed, root = _feed(spark, tables_dir, "observations", "stream-dedupe")
    runner.run_to_folder(observations.drop_resent(feed), f"{root}/out", f"{root}/_checkpoint")
    return spark.read.parquet(f"{root}/out")


def _fixed_keys(spark: SparkSession, tables_dir: str, root: str):
    """Dictionaries of patients and visits, stored beside the progress of the stream that uses them."""
    patients = stored_dictionary(f"{root}/patients", read_clinical(spark, tables_dir, "patients"), "patient_id")
    encounters = stored_dictionary(f"{root}/encounters", read_clinical(spark, tables_dir, "encounters"), "encounter_id")
    return patients, encounters


def stream_deidentify_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The vitals feed de-identified as it arrives, with dictionaries fixed before the start."""
    feed, root = _feed(spark, tables_dir, "observations", "stream-deid")
    released = observations.deidentify_observations(feed, *_fixed_keys(spark, tables_dir, root), seed=DEMO_SEED)
    runner.run_to_folder(released, f"{root}/out", f"{root}/_checkpoint")
    return spark.read.parquet(f"{root}/out")


def stream_late_observations_release(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The vitals feed released as it arrives; rows over a day late go to a report. Both tables read back together."""
    feed, root = _feed(spark, tables_dir, "observations", "stream-late")
    marked = observations.mark_late(feed)
    released = observations.deidentify_observations(marked, *_fixed_keys(spark, tables_dir, root), seed=DEMO_SEED)
    late = F.col("too_late")
    runner.run_to_folders(released, {f"{root}/release": ~late, f"{root}/late": late}, f"{root}/_checkpoint")
    tables = [spark.read.parquet(f"{root}/{name}").drop("batch") for name in ("release", "late")]
    return tables[0].unionByName(tables[1])


def stream_intake_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export lines streamed into typed intake rows and a quarantine; the quarantine read back."""
    lines, root = _feed(spark, tables_dir, "intake_lines", "stream-intake")
    good, bad = intake.split_stream(lines)
    runner.run_to_folder(good, f"{root}/intake", f"{root}/_checkpoint_intake")
    runner.run_to_folder(bad, f"{root}/quarantine", f"{root}/_checkpoint_quarantine")
    return spark.read.parquet(f"{root}/quarantine")


# ---------------------------------------------------------------------------
# Incremental releases and releases of several tables
# ---------------------------------------------------------------------------


def upsert_deidentified_encounters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encounters released in two batches (before and from 2023-01-01), the second merged in place."""
    catalog = clinical_catalog(spark, tables_dir, "upsert")
    enc = read_clinical(spark, tables_dir, "encounters")
    keep = ["facility", "admission_date", "discharge_date", "last_updated_date", "drg", "age", "cost_encounter"]
    names = {"encounter_id": "encounter_key", "patient_id": "patient_key"}
    args = dict(
        release_name="release.encounters_upsert",
        mapping_name="vault.encounters_upsert_mapping",
        key="encounter_id",
        version="last_updated_date",
        masked=["encounter_id", "patient_id"],
        keep=keep,
        names=names,
    )
    cutoff = F.lit("2023-01-01").cast("date")
    upsert.merge_batch(catalog, enc.where(F.col("last_updated_date") < cutoff), **args)
    upsert.merge_batch(catalog, enc.where(F.col("last_updated_date") >= cutoff), **args)
    return catalog.read("release.encounters_upsert").drop(upsert.BUCKET)


def deidentify_all_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patients, encounters, charge lines and observations released together; one status row per table."""
    catalog = clinical_catalog(spark, tables_dir, "all-tables")
    frames = {t: read_clinical(spark, tables_dir, t) for t in ("patients", "encounters", "charge_lines", "observations")}
    return linked_release.release_together(catalog, frames, linked_release.CLINICAL_RULES, seed=DEMO_SEED)


def suggest_policy_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule suggestions for every column of the clinical tables, learned from accepted stored policies."""
    catalog = TableCatalog(spark, {"clinical": tables_dir})
    names = ["encounters", "patients", "charge_lines", "observations", "facilities"]
    tables = {f"clinical.{n}": catalog.read(f"clinical.{n}") for n in names}
    accepted = []
    for row in catalog.read(POLICIES).orderBy("policy_id").collect():
        policy = Policy.from_row(row)
        if check_policy(policy, catalog.schema_of) is None:
            accepted.append(policy)
    return suggest.suggest_rules(spark, tables, accepted)


def growing_order_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order-keeping patient keys, issued year by year as encounters arrive; one row per year and patient."""
    path = f"{fresh_folder(spark, 'order-keys')}/patient_keys"
    seen = read_clinical(spark, tables_dir, "encounters").where("patient_id is not null")
    seen = seen.select(F.year("last_updated_date").alias("year"), "patient_id").distinct()
    keys = issue_keys(spark, path, seen.limit(0).select("patient_id"))
    # One row for each year.
    for row in seen.select("year").distinct().orderBy("year").collect():
        keys = issue_keys(spark, path, seen.where(F.col("year") == row.year).select("patient_id"))
    return seen.join(keys, F.col("patient_id") == F.col("value")).select("year", "patient_id", F.col("key").alias("patient_key"))


# ---------------------------------------------------------------------------
# People behind the records
# ---------------------------------------------------------------------------


def person_pseudonyms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every patient record with the number of its person; shared chart or national numbers tell who is who."""
    return persons.person_keys(read_clinical(spark, tables_dir, "patients"), "patient_id", ["mrn", "national_id"])


def linkage_attack_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whom somebody singles out in the written patient release who knows sex, postcode and true birth date."""
    catalog, policy, _ = run_stored_policy(spark, tables_dir, 103, "linkage-attack")
    return linkage.candidates_by_date(
        read_clinical(spark, tables_dir, "patients"),
        catalog.read(policy.output_name),
        key="patient_id",
        same=["sex", "zip5"],
        date="birth_date",
        days=max(map(abs, policy.bounds)),
    )


def release_patients_in_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Birth date, postcode and sex of every patient as ranges that at least five patients share."""
    columns = ["birth_date", "zip5", "sex"]
    return ranges.in_ranges(numbered(spark, tables_dir, "patients", keep=columns).df, "row_id", columns, k=5)


# ---------------------------------------------------------------------------
# Policies under review, and releases of tables made on the way
# ---------------------------------------------------------------------------


def policy_problem_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Everything wrong with every stored policy, so that its author can mend it in one go."""
    return problem_list(spark, TableCatalog(spark, {"clinical": tables_dir}), POLICIES)


def release_stay_vitals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One released row for each stay with its peak vitals as a map."""
    seen = read_clinical(spark, tables_dir, "observations")
    # Peaks are found for each vital first, so that a stay with very many readings is reduced where they lie.
    peaks = seen.groupBy("encounter_id", "code").agg(
        F.max("value").alias("peak"), F.max("patient_id").alias("patient_id"), F.min("observed_at").alias("first_at"), F.max("observed_at").alias("last_at")
    )
    stays = peaks.groupBy("encounter_id").agg(
        F.max("patient_id").alias("patient_id"),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.map_from_entries(F.collect_list(F.struct("code", "peak"))).alias("peaks"),
    )
    catalog = clinical_catalog(spark, tables_dir, "stay-vitals")
    write_table(stays, "intake.stay_vitals", catalog)
    policy = Policy(
        "intake.stay_vitals",
        "release.stay_vitals",
        "vault.stay_vitals_mapping",
        columns_masked_but_relative=["encounter_id", "patient_id"],
        columns_dates_moved_in_tandem=["first_at", "last_at"],
        scale_date_movement=[-7, 7],
    )
    run_policy(catalog, policy, seed=DEMO_SEED, order_by=["encounter_id"])
    return catalog.read(policy.output_name)
