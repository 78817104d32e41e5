"""Tables released together keep joining: shared ids, one offset per patient."""

from __future__ import annotations

from pyspark.sql import functions as F

from tableveil.plans.linked_release import CLINICAL_RULES, release_together
from tableveil.plans.release import number_input
from tableveil.session import fresh_folder
from tableveil.sources.tables import TableCatalog

from conftest import data_dir


def _offsets(catalog, frames, table, column):
    """(original patient_id, offset in days of ``column``) per released row."""
    original = number_input(frames[table], "all").df.select("row_id", "patient_id", F.col(column).alias("before"))
    released = catalog.read(f"release.{table}_all").select("row_id", F.col(column).alias("after"))
    return original.join(released, "row_id").select(
        "patient_id",
        ((F.unix_seconds(F.col("after").cast("timestamp")) - F.unix_seconds(F.col("before").cast("timestamp"))) / 86400)
        .cast("long")
        .alias("days"),
    )


def test_shared_ids_and_offsets(spark):
    folder = data_dir("sf0.001")
    catalog = TableCatalog(spark, {"clinical": folder}, write_root=fresh_folder(spark, "linked"))
    frames = {t: catalog.read(f"clinical.{t}") for t in ("patients", "encounters", "charge_lines", "observations")}
    status = {r.table_name: r for r in release_together(catalog, frames, CLINICAL_RULES, seed="s").collect()}
    assert status["encounters"].output_rows == frames["encounters"].count()

    # The same original visit maps to the same id in every mapping.
    maps = [catalog.read(f"vault.{t}_all_mapping") for t in ("encounters", "charge_lines", "observations")]
    visits = maps[0].unionByName(maps[1]).unionByName(maps[2]).where(F.col("column_name") == "encounter_id")
    per_value = visits.groupBy("original_value").agg(F.countDistinct("de_id_value").alias("ids"))
    assert per_value.where(F.col("ids") != 1).count() == 0

    # Every row of one patient, in encounters and observations, moves by one offset.
    both = _offsets(catalog, frames, "encounters", "admission_date").unionByName(
        _offsets(catalog, frames, "observations", "observed_at")
    )
    per_patient = both.where(F.col("patient_id").isNotNull()).groupBy("patient_id").agg(
        F.countDistinct("days").alias("k"), F.min("days").alias("lo"), F.max("days").alias("hi")
    )
    assert per_patient.count() > 0
    assert per_patient.where(F.col("k") != 1).count() == 0
    assert per_patient.where((F.col("lo") < -30) | (F.col("hi") > 30)).count() == 0
