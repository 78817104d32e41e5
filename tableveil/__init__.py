"""tableveil: policy-driven de-identification of large tables on Spark.

A policy names, for one input table, the columns to replace by order-keeping
pseudonyms, the date and time columns to move together by a random number of
days per row, the columns to blank and the numeric columns to round into
buckets.  The engine checks the policy against the table's schema, applies the
rules with built-in DataFrame expressions and writes a released copy plus a
mapping from pseudonyms back to the original values.
"""

from tableveil.operators.numbering import with_row_id
from tableveil.operators.pseudonymize import build_dictionaries, build_dictionary, pseudonymize
from tableveil.operators.rules import bucket, build_mapping, ordered, shift_dates, suppress, with_day_offset
from tableveil.plans.job import run, run_policy
from tableveil.plans.policy import Policy, PolicyError, validate_policy
from tableveil.plans.release import Release, apply_policy, release_table
from tableveil.sinks import write_mapping, write_table
from tableveil.sources.csv_intake import read_csv
from tableveil.sources.tables import TableCatalog, read_table

__all__ = [
    "Policy",
    "PolicyError",
    "Release",
    "TableCatalog",
    "apply_policy",
    "bucket",
    "build_dictionaries",
    "build_dictionary",
    "build_mapping",
    "ordered",
    "pseudonymize",
    "read_csv",
    "read_table",
    "release_table",
    "run",
    "run_policy",
    "shift_dates",
    "suppress",
    "validate_policy",
    "with_day_offset",
    "with_row_id",
    "write_mapping",
    "write_table",
]
