"""CSV export lines: the Spark parser agrees with Python's csv module on every line."""

from __future__ import annotations

import csv
import datetime as dt
import re

from tableveil.sources import csv_intake

from conftest import data_dir

KINDS = "isidddisif"


def _parse(v, kind):
    if v == "":
        return True, None
    try:
        if kind == "i":
            return (True, int(v)) if re.fullmatch(r"[+-]?[0-9]+", v) and -(2**63) <= int(v) < 2**63 else (False, None)
        if kind == "d":
            return (True, dt.date.fromisoformat(v)) if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v) else (False, None)
        if kind == "f":
            ok = re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", v)
            return (True, float(v)) if ok else (False, None)
    except ValueError:
        return False, None
    return True, v


def _brute_force(rows):
    good, bad = {}, set()
    for f, n, line in rows:
        text = line[:-1] if line.endswith("\r") else line
        if n == 1 or text == "":
            continue
        fields = next(csv.reader([text]))
        parsed = [_parse(v, k) for v, k in zip(fields, KINDS)]
        if len(fields) == 10 and all(ok for ok, _ in parsed):
            good[(f, n)] = tuple(v for _, v in parsed)
        else:
            bad.add((f, n))
    return good, bad


def _check(spark, lines):
    good, bad = csv_intake.load_exports(lines)
    got_good = {(r[0], r[1]): tuple(r[2:]) for r in good.collect()}
    got_bad = {(r[0], r[1]) for r in bad.collect()}
    want_good, want_bad = _brute_force([tuple(r) for r in lines.collect()])
    assert got_good == want_good
    assert got_bad == want_bad


def test_exports_match_python_csv(spark):
    _check(spark, spark.read.parquet(f"{data_dir('sf0.01')}/intake_lines.parquet"))


def test_odd_lines(spark):
    # Made-up export lines covering quoting, carriage returns and malformed fields.
    header = "﻿patient_id,encounter_id,facility,admission_date,discharge_date,last_updated_date,drg,race,age,cost_encounter"
    lines = [
        header,
        '1,V1,10,2020-01-01,2020-01-02,2020-01-03,5,"white, not hispanic",40,12.5\r',
        '2, v2,10,2020-01-01,,2020-01-03,5,"say ""hi""",40,',
        "3,V3,10,01/02/2020,2020-01-02,2020-01-03,5,black,40,1.0",
        "4,V4,10,2020-01-01,2020-01-02,2020-01-03,5,black,4.5,1.0",
        "5,V5,10,2020-01-01,2020-01-02,2020-01-03,5,black,40,$1.0",
        "6,V6,10,2020-01-01,2020-01-02,2020-01-03,5,black,40",
        "7,V7,10,2020-01-01,2020-01-02,2020-01-03,5,black,40,1.0,extra",
        "\r",
        "",
        "8,V8,10,2020-02-30,2020-01-02,2020-01-03,5,black,40,1.0",
    ]
    df = spark.createDataFrame([("f.csv", i + 1, l) for i, l in enumerate(lines)], "file_name string, line_no bigint, line string")
    _check(spark, df)
    good, _ = csv_intake.load_exports(df)
    races = sorted(r.race for r in good.collect())
    assert races == ['say "hi"', "white, not hispanic"]
