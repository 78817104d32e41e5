"""Apply a policy to a table: the released copy and its pseudonym mapping.

Plan shape, for N rows, C columns and M masked columns:

1. number the rows 1..N (one range shuffle, pinned);
2. build one dictionary per masked column (pre-aggregated distinct values,
   numbered and pinned);
3. one ``select`` computes every column: pseudonym lookups, the shift with one
   draw per row, typed NULLs and buckets.  Unlisted columns pass through.

Lookups in bounded dictionaries are broadcast joins.  Larger ones shuffle, once
for each column, so they are done on the masked columns alone; the pseudonyms
found are pinned, serve the mapping, and join the whole rows by row id.

The mapping lists, per row and masked column, the original value as text and
its pseudonym; it is read from the same pinned ids as the released table.
"""

from __future__ import annotations

import secrets
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableveil.functions.draws import day_offset, uniform_draw
from tableveil.functions.rules import as_text, bucket_value, shift_value, suppressed
from tableveil.operators.numbering import Numbered, number_rows, order_columns
from tableveil.operators.pseudonymize import Dictionary, build_dictionaries, leading_dictionary, lookup, marks_fit
from tableveil.plans.policy import Policy
from tableveil.session import codec, pin

# Suffix of released values in ``Release.paired``, which holds each row's
# original and released values side by side for audits.
RELEASED = "__released"
_DAYS = "__tv_days"

MAPPING_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("original_value", T.StringType()),
        T.StructField("de_id_value", T.StringType()),
    ]
)


@dataclass
class Rules:
    """The four rules for one table, already checked against its schema."""

    masked: list[str] = field(default_factory=list)
    shifted: list[str] = field(default_factory=list)
    bounds: tuple[int, int] = (0, 0)
    removed: list[str] = field(default_factory=list)
    buckets: list[tuple[str, int]] = field(default_factory=list)

    @classmethod
    def of(cls, policy: Policy) -> "Rules":
        # A column listed twice would be refused; dedupe keeps only list order.
        return cls(
            masked=list(dict.fromkeys(policy.masked)),
            shifted=list(dict.fromkeys(policy.shifted)),
            bounds=policy.bounds,
            removed=list(dict.fromkeys(policy.removed)),
            buckets=policy.buckets,
        )


@dataclass
class Release:
    """Released table, mapping (None when nothing is masked) and the dictionaries used."""

    output: DataFrame
    mapping: DataFrame | None
    dictionaries: dict[str, Dictionary]
    rows: int
    paired: DataFrame | None = None



def number_input(
    df: DataFrame,
    order_by: str | list[str] | None = "all",
    id_col: str = "row_id",
    keep: list[str] | None = None,
) -> Numbered:
    """Number the input rows, ordered by all columns (default), some, or none.

    Rows that differ only in the last sort columns are the same rows if ``keep``
    leaves those columns out, so these are neither sorted by nor moved.
    """
    if order_by is None:
        return number_rows(df, None, id_col, keep=keep)
    names = df.columns if order_by == "all" else [order_by] if isinstance(order_by, str) else list(order_by)
    while keep is not None and len(names) > 1 and names[-1] not in keep:
        names = names[:-1]
    return replace(number_rows(df, order_columns(df, names), id_col, keep=keep), leading=names[0])


def apply_rules(
    numbered: DataFrame,
    rules: Rules,
    seed: str | None = None,
    dictionaries: dict[str, Dictionary] | None = None,
    rows: int | None = None,
    offset_key: Column | None = None,
    id_col: str = "row_id",
    input_schema: T.StructType | None = None,
    leading: str | None = None,
    linked: DataFrame | None = None,
) -> Release:
    """Apply ``rules`` to a numbered table (``id_col`` first, then the input columns).

    ``offset_key`` chooses what one shift offset belongs to (default: the row
    id); the draw is keyed on ``"<seed>:<key>"``.  Without a seed a fresh
    secret is drawn, so a release cannot be undone from the published row ids.
    ``input_schema`` gives the input's columns when removed columns were left
    out of the numbered copy; they are released as typed NULLs all the same.
    ``leading`` names the column that ``numbered`` is ordered by first, if any.
    ``linked`` holds the numbered rows with further columns for ``offset_key``.
    """
    if seed is None:
        seed = secrets.token_hex(16)
    dictionaries = dict(dictionaries or {})
    schema = input_schema or T.StructType([f for f in numbered.schema.fields if f.name != id_col])
    input_cols = [f.name for f in schema.fields if f.name != id_col]
    types = {f.name: f.dataType for f in schema.fields}
    present = set(numbered.columns)
    missing = [c for c in rules.masked if c not in dictionaries]
    if leading in missing and rows and marks_fit(rows):
        dictionaries[leading] = leading_dictionary(Numbered(numbered, rows, leading=leading), id_col)
        missing.remove(leading)
    dictionaries.update(build_dictionaries(numbered, missing))

    lo, hi = rules.bounds
    key = offset_key if offset_key is not None else F.col(id_col)
    days = day_offset(uniform_draw(seed, key), lo, hi) if rules.shifted else None
    id_cols = {c: f"__tv_id_{i}" for i, c in enumerate(rules.masked)}

    def looked_up(df: DataFrame) -> DataFrame:
        for c, found in id_cols.items():
            df = lookup(df, dictionaries[c], c, found, salt_key=F.xxhash64(F.col(id_col)), row_id=F.col(id_col))
        return df

    if linked is None and all(dictionaries[c].is_small for c in rules.masked):
        wide = masks = looked_up(numbered)
    else:
        drawn = [] if days is None or offset_key is None else [days.alias(_DAYS)]
        narrow = (numbered if linked is None else linked).select(id_col, *[F.col(f"`{c}`") for c in rules.masked], *drawn)
        masks = pin(looked_up(narrow), codec(numbered.sparkSession))
        wide = numbered.join(masks.drop(*rules.masked), id_col)
        days = F.col(_DAYS) if drawn else days
    removed = set(rules.removed)
    shifted = set(rules.shifted)
    widths = dict(rules.buckets)

    def released(c: str) -> Column:
        col = F.col(f"`{c}`")
        if c in id_cols:
            return F.col(id_cols[c]).alias(c)
        if c in shifted:
            return shift_value(col, types[c], days).alias(c)
        if c in removed:
            return suppressed(types[c]).alias(c)
        if c in widths:
            return bucket_value(col, types[c], widths[c]).alias(c)
        return col

    output = wide.select(F.col(id_col), *[released(c) for c in input_cols])
    mapping = None
    if rules.masked:
        entries = F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    as_text(F.col(f"`{c}`"), types[c]).alias("original_value"),
                    F.col(id_cols[c]).cast("string").alias("de_id_value"),
                )
                for c in rules.masked
            ]
        )
        mapping = masks.select(F.col(id_col).alias("row_id"), F.inline(entries))
    paired = wide.select(
        F.col(id_col),
        *[F.col(f"`{c}`") for c in input_cols if c in present],
        *[released(c).alias(c + RELEASED) for c in input_cols if c in present],
    )
    return Release(output=output, mapping=mapping, dictionaries=dictionaries, rows=rows or 0, paired=paired)


def release_table(
    df: DataFrame,
    policy: Policy | Rules,
    seed: str | None = None,
    order_by: str | list[str] | None = "all",
    numbered: Numbered | None = None,
) -> Release:
    """Number ``df``, unless it comes ``numbered``, and apply the policy's rules; nothing is written."""
    rules = policy if isinstance(policy, Rules) else Rules.of(policy)
    removed = set(rules.removed)
    keep = [c for c in df.columns if c not in removed]
    numbered = numbered or number_input(df, order_by, keep=keep)
    return apply_rules(numbered.df, rules, seed=seed, rows=numbered.count, input_schema=df.schema, leading=numbered.leading)


def apply_policy(
    df: DataFrame,
    policy: Policy | Rules,
    order_by: str | list[str] | None = None,
    seed: str | None = None,
) -> Release:
    """Number ``df`` (in no stated order unless ``order_by``) and apply every rule of ``policy``."""
    return release_table(df, policy, seed=seed, order_by=order_by)
