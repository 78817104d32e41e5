"""The de-identification policy: one row of eight fields, and its checks.

Fields (the stored policy table has exactly these columns, plus an optional
integer key when several policies are stored together):

==============================  ================  =========================================
table_name_input                string            table to read (required)
table_name_output               string            table to write; default input + '_deid'
table_name_output_mapping       string            mapping to write; default input + '_deid_mapping'
columns_masked_but_relative     array<string>     columns replaced by order-keeping pseudonyms
columns_dates_moved_in_tandem   array<string>     date/time columns moved by one offset per row
scale_date_movement             array<bigint>     shift bounds in days, either order; default [0, 0]
columns_removed                 array<string>     columns blanked (kept as typed NULLs)
columns_bucketed                array<string>     flat pairs: column, integer width, ...
==============================  ================  =========================================

Blank and NULL names are ignored in the mask, shift and remove lists; in the
bucket list every entry counts.  A policy is checked against the input schema
before any data row is read, and a refused policy writes nothing.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row
from pyspark.sql import types as T

from tableveil.functions.types import is_masked_type_ok, is_numeric, is_temporal, released_type

POLICY_FIELDS: dict[str, T.DataType] = {
    "table_name_input": T.StringType(),
    "table_name_output": T.StringType(),
    "table_name_output_mapping": T.StringType(),
    "columns_masked_but_relative": T.ArrayType(T.StringType()),
    "columns_dates_moved_in_tandem": T.ArrayType(T.StringType()),
    "scale_date_movement": T.ArrayType(T.LongType()),
    "columns_removed": T.ArrayType(T.StringType()),
    "columns_bucketed": T.ArrayType(T.StringType()),
}

POLICY_TABLE_SCHEMA = T.StructType([T.StructField(n, t) for n, t in POLICY_FIELDS.items()])

# Refusal reasons, in the order they are checked.
REASONS = (
    "no_input",
    "missing_table",
    "bounds",
    "odd_buckets",
    "width",
    "listed_twice",
    "unknown_column",
    "not_temporal",
    "not_numeric",
    "not_orderable",
    "same_table",
)

_INTEGER = re.compile(r"^[+-]?[0-9]+$")


class PolicyError(ValueError):
    """A policy that cannot be applied; ``reason`` is one of ``REASONS`` or a schema problem.

    ``field`` and ``item`` say which field of the policy is at fault and what in it, where that is known.
    """

    def __init__(self, reason: str, message: str, field: str | None = None, item: str | None = None):
        super().__init__(f"{reason}: {message}")
        self.reason, self.field, self.item = reason, field, item


def _blank(s: str | None) -> bool:
    return s is None or s.strip() == ""


def _names(values: list[str] | None) -> list[str]:
    return [v for v in (values or []) if not _blank(v)]


@dataclass(frozen=True)
class Policy:
    """One de-identification policy; lists are kept as given (blanks included)."""

    table_name_input: str | None
    table_name_output: str | None = None
    table_name_output_mapping: str | None = None
    columns_masked_but_relative: list[str] | None = None
    columns_dates_moved_in_tandem: list[str] | None = None
    scale_date_movement: list[int] | None = None
    columns_removed: list[str] | None = None
    columns_bucketed: list[str] | None = None
    policy_id: int | None = field(default=None, compare=False)

    @classmethod
    def from_row(cls, row: Row | dict) -> "Policy":
        d = row.asDict() if isinstance(row, Row) else dict(row)

        def lst(name):
            v = d.get(name)
            return None if v is None else list(v)

        return cls(
            table_name_input=d.get("table_name_input"),
            table_name_output=d.get("table_name_output"),
            table_name_output_mapping=d.get("table_name_output_mapping"),
            columns_masked_but_relative=lst("columns_masked_but_relative"),
            columns_dates_moved_in_tandem=lst("columns_dates_moved_in_tandem"),
            scale_date_movement=lst("scale_date_movement"),
            columns_removed=lst("columns_removed"),
            columns_bucketed=lst("columns_bucketed"),
            policy_id=d.get("policy_id"),
        )

    @classmethod
    def from_table(cls, df: DataFrame, policy_id: int | None = None) -> "Policy":
        """Load a stored policy: the table's only row, or the row with ``policy_id``.

        Refuses unknown columns, wrong field types and anything but exactly one row.
        """
        allowed = dict(POLICY_FIELDS, policy_id=None)
        for f in df.schema.fields:
            if f.name not in allowed:
                raise PolicyError("schema", f"unknown policy column {f.name!r}")
            want = allowed[f.name]
            if want is None:
                if not isinstance(f.dataType, (T.IntegerType, T.LongType, T.ShortType)):
                    raise PolicyError("schema", "policy_id must be an integer")
            elif not _type_ok(f.dataType, want):
                raise PolicyError("schema", f"{f.name} must be {want.simpleString()}")
        if "table_name_input" not in df.columns:
            raise PolicyError("no_input", "policy has no table_name_input column")
        rows = df if policy_id is None else df.where(df["policy_id"] == policy_id)
        found = rows.take(2)
        if len(found) != 1:
            raise PolicyError("schema", f"policy table must hold exactly one row, found {len(found)}")
        return cls.from_row(found[0])

    # ---- normalized views -------------------------------------------------
    @property
    def masked(self) -> list[str]:
        return _names(self.columns_masked_but_relative)

    @property
    def shifted(self) -> list[str]:
        return _names(self.columns_dates_moved_in_tandem)

    @property
    def removed(self) -> list[str]:
        return _names(self.columns_removed)

    @property
    def bounds(self) -> tuple[int, int]:
        """(lo, hi) of the shift; empty or missing bounds mean no movement."""
        b = [int(x) for x in (self.scale_date_movement or []) if x is not None]
        if not b:
            return (0, 0)
        return (min(b), max(b))

    @property
    def buckets(self) -> list[tuple[str, int]]:
        """(column, |width|) pairs in list order (the list must already be valid)."""
        raw = list(self.columns_bucketed or [])
        return [(raw[i], abs(int(raw[i + 1]))) for i in range(0, len(raw) - 1, 2)]

    @property
    def output_name(self) -> str:
        return self.table_name_output if not _blank(self.table_name_output) else f"{self.table_name_input}_deid"

    @property
    def mapping_name(self) -> str:
        if not _blank(self.table_name_output_mapping):
            return self.table_name_output_mapping
        return f"{self.table_name_input}_deid_mapping"

    def rule_of(self) -> dict[str, tuple[str, int | None]]:
        """Column -> (rule, width) for every listed column."""
        rules: dict[str, tuple[str, int | None]] = {}
        for c in self.masked:
            rules[c] = ("mask", None)
        for c in self.shifted:
            rules[c] = ("shift", None)
        for c in self.removed:
            rules[c] = ("remove", None)
        for c, w in self.buckets:
            rules[c] = ("bucket", w)
        return rules


def _type_ok(actual: T.DataType, want: T.DataType) -> bool:
    if isinstance(actual, T.NullType):
        return True
    if isinstance(want, T.ArrayType):
        if not isinstance(actual, T.ArrayType):
            return False
        el = actual.elementType
        if isinstance(el, T.NullType):
            return True
        if isinstance(want.elementType, T.LongType):
            return isinstance(el, (T.LongType, T.IntegerType, T.ShortType, T.ByteType))
        return isinstance(el, T.StringType)
    return isinstance(actual, type(want))


def policy_problems(
    policy: Policy,
    schema_of: Callable[[str], T.StructType | None],
) -> list[tuple[str, str, str | None]]:
    """Everything wrong with a policy as (reason, field, item), in the order of ``REASONS``.

    ``schema_of`` resolves a table name to its schema, or None when the table
    does not exist.  Only schemas are read, never data rows.  Without an input
    table nothing can be said about its columns, and an unknown column has no
    wrong type.
    """
    found: list[tuple[str, str, str | None]] = []
    schema = None
    if _blank(policy.table_name_input):
        found.append(("no_input", "table_name_input", None))
    elif (schema := schema_of(policy.table_name_input)) is None:
        found.append(("missing_table", "table_name_input", policy.table_name_input))
    bounds, entries = policy.scale_date_movement, list(policy.columns_bucketed or [])
    if bounds is not None and len(bounds) not in (0, 2):
        found.append(("bounds", "scale_date_movement", None))
    if len(entries) % 2:
        found.append(("odd_buckets", "columns_bucketed", entries[-1]))
    for column, width in zip(entries[::2], entries[1::2]):
        if width is None or not _INTEGER.match(width.strip()) or int(width) == 0:
            found.append(("width", "columns_bucketed", column))
    lists = {
        "columns_masked_but_relative": policy.masked,
        "columns_dates_moved_in_tandem": policy.shifted,
        "columns_removed": policy.removed,
        "columns_bucketed": entries[::2],
    }
    every = [c for columns in lists.values() for c in columns]
    found += [("listed_twice", field, c) for field, columns in lists.items() for c in columns if every.count(c) > 1]
    if schema is not None:
        types = {f.name: f.dataType for f in schema.fields}
        found += [("unknown_column", field, c) for field, columns in lists.items() for c in columns if c not in types]
        for reason, field, fits in (
            ("not_temporal", "columns_dates_moved_in_tandem", is_temporal),
            ("not_numeric", "columns_bucketed", is_numeric),
            ("not_orderable", "columns_masked_but_relative", is_masked_type_ok),
        ):
            found += [(reason, field, c) for c in lists[field] if c in types and not fits(types[c])]
    names = {
        "table_name_input": policy.table_name_input,
        "table_name_output": policy.output_name,
        "table_name_output_mapping": policy.mapping_name,
    }
    if _blank(policy.table_name_input):
        # Without an input there are no default names either.
        names = {field: getattr(policy, field) for field in names}
    stripped = {field: name.strip() for field, name in names.items() if not _blank(name)}
    shared = [name for name in stripped.values() if list(stripped.values()).count(name) > 1]
    found += [("same_table", field, name) for field, name in stripped.items() if name in shared]
    return list(dict.fromkeys(found))


def check_policy(policy: Policy, schema_of: Callable[[str], T.StructType | None]) -> str | None:
    """The first refusal reason (see ``REASONS``), or None when the policy is accepted."""
    problems = policy_problems(policy, schema_of)
    return problems[0][0] if problems else None


def validate_policy(policy: Policy, schema_of: Callable[[str], T.StructType | None]) -> T.StructType:
    """Raise ``PolicyError`` for a refused policy; return the input schema otherwise."""
    problems = policy_problems(policy, schema_of)
    if problems:
        reason, field, item = problems[0]
        listed = "; ".join(f"{r} in {f}" + (f": {i}" if i is not None else "") for r, f, i in problems)
        raise PolicyError(reason, f"policy {policy.policy_id or ''} refused ({listed})", field, item)
    schema = schema_of(policy.table_name_input)
    if any(f.name.lower() == "row_id" for f in schema.fields):
        raise PolicyError("row_id", "the input already has a row_id column", "table_name_input", policy.table_name_input)
    return schema


def plan_rows(policy: Policy, schema: T.StructType) -> list[tuple]:
    """Per input column: (position, name, in_type, rule, width, lo, hi, out_type)."""
    rules = policy.rule_of()
    lo, hi = policy.bounds
    out = []
    for i, f in enumerate(schema.fields, start=1):
        rule, width = rules.get(f.name, ("none", None))
        out.append(
            (
                i,
                f.name,
                f.dataType.simpleString(),
                rule,
                width if rule == "bucket" else None,
                lo if rule == "shift" else None,
                hi if rule == "shift" else None,
                released_type(f.dataType, rule).simpleString(),
            )
        )
    return out
