"""One small workbook, made up for this test, whose eight tables were worked out by hand."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from sheetmart.operators.integrity import ValidationError
from sheetmart.plans import benefits as model
from sheetmart.plans import jobs, runs
from sheetmart.sources.xlsx_writer import workbook_file

SHEETS = {
    "Carrier": [
        ("Acme",),
        (" Acme\t",),
        ("acme",),
        ("Birch\xa0",),
        ("  ",),
        (None,),
    ],
    "Network Type": [
        ("In",),
        ("Out",),
    ],
    "Plan Category": [
        ("Family",),
        ("Single",),
    ],
    "Plan Type": [
        ("HMO",),
        ("PPO",),
    ],
    "Service Type": [
        ("Basic",),
        ("Major",),
    ],
    "Procedure": [
        ("D1", "Exam", "Basic"),
        (" D1", "Exam, repeat", "Basic"),
        ("D2", "Bridge", "Unlisted"),
        ("D2", "Crown", "Major "),
        ("D3", "Filling", None),
        (" ", "Blank code", "Basic"),
        (None, "No code", "Basic"),
    ],
    "Plan": [
        ("Acme", "Gold", "P1", "PPO", "Family", 1.005),
        ("Acme ", "Gold", " P1", "PPO", "Family", 1.005),
        ("Birch", "Gold", "P2", "HMO", "Single", None),
        ("Birch", "Silver", "P3", "PPO", "Single", 20.0),
        ("ACME", "Bronze", "P4", "PPO", "Single", 5.0),
        ("Acme", "Draft", None, "PPO", "Single", 5.0),
    ],
    "Plan Benefit": [
        ("Acme", "P1", "Gold", "D1", "Basic", "In", 10.0, 0.125, "Yes", "No", None, None),
        ("Birch", "P3", "Silver", "D2", "Major", "Out", None, 0.5, "Yes", "Yes", None, "a"),
        ("Birch", "P3", "Silver", "D2", "Major", "Out", None, 0.5, "Yes", "Yes", None, "b"),
        ("Birch", "P3", "Silver ", "D2", "Major", "Out", None, 0.5, "Yes", "Yes", None, " b"),
        ("Nobody", "P9", "Silver", "D1", "Major", "In", 0.0, None, "no", None, 15.0, None),
        (None, "P3", "Silver", "D1", "Basic", "Out", 1.0, None, "No", "No", None, None),
        ("Birch", "P3", "Silver", "D3", "Basic", "In", 2.0, None, "No", "No", None, None),
        ("ACME", "P4", "Bronze", "D1", "Basic", "In", 3.0, None, "maybe", "No", None, None),
    ],
}

# Rows without their load time; amounts as text.  Both plans named Gold get the first benefit, notes
# keep two equal benefits apart, an unknown label drops a row before its flags are read, and of two
# rows with one procedure code only those with a known service type count.
TABLES = {
    "carrier": [
        (1, "Acme"),
        (2, "Birch"),
        (3, "acme"),
    ],
    "network_type": [
        (1, "In"),
        (2, "Out"),
    ],
    "plan_category": [
        (1, "Family"),
        (2, "Single"),
    ],
    "plan_type": [
        (1, "HMO"),
        (2, "PPO"),
    ],
    "service_type": [
        (1, "Basic"),
        (2, "Major"),
    ],
    "procedure": [
        ("", "Blank code", 1),
        ("D1", "Exam", 1),
        ("D2", "Crown", 2),
    ],
    "plan": [
        (1, 1, 2, 1, "P1", "Gold", "1.01"),
        (2, 2, 1, 2, "P2", "Gold", None),
        (3, 2, 2, 2, "P3", "Silver", "20.00"),
    ],
    "plan_benefit": [
        (1, 1, "D1", 1, 1, "10.00", "0.13", True, False, None),
        (2, 2, "D1", 1, 1, "10.00", "0.13", True, False, None),
        (3, 3, "D1", 1, 2, "0.00", None, False, None, "15.00"),
        (4, 3, "D2", 2, 2, None, "0.50", True, True, None),
        (5, 3, "D2", 2, 2, None, "0.50", True, True, None),
    ],
}


def write_workbook(folder, sheets):
    """The sheets as one ``.xlsx`` file; columns of numbers are stored as numbers."""
    os.makedirs(folder)
    layout, rows = [], {}
    for i, (name, found) in enumerate(sheets.items()):
        headers = list(model.SHEET_HEADERS[name])
        layout.append((name, headers, [any(isinstance(r[c], float) for r in found) for c in range(len(headers))]))
        rows[i] = [[None if v is None else str(v) for v in r] for r in found]
    with open(f"{folder}/upload.xlsx", "wb") as out:
        out.write(workbook_file(layout, rows))


def test_workbook_to_all_eight_tables(spark, tmp_path):
    namespace, root = runs.workspace(spark, "worked-case")
    write_workbook(tmp_path / "files", SHEETS)
    jobs.refresh_from_workbooks(spark, str(tmp_path / "files"), namespace, root, runs.RUN_LOAD_TIME)
    amounts = ("cost", *model.BENEFIT_NUMBERS)

    def read():
        tables = jobs.model_tables(spark, namespace)
        text = lambda df: df.select(*[F.col(c).cast("string") if c in amounts else c for c in df.columns if c != "load_timestamp"])
        return {name: sorted(map(tuple, text(df).collect())) for name, df in tables.items()}

    assert read() == TABLES

    carriers = F.col("carrier_id")
    with pytest.raises(ValidationError):
        jobs.delete_cascade(spark, namespace, root, "carrier", carriers == 1)
    assert read() == TABLES
    assert jobs.delete_cascade(spark, namespace, root, "carrier", carriers == 3) == {"carrier": 1}
    assert jobs.delete_cascade(spark, namespace, root, "plan", F.col("plan_id") == 3) == {"plan": 1, "plan_benefit": 3}
    left = {**TABLES, "carrier": TABLES["carrier"][:2], "plan": TABLES["plan"][:2], "plan_benefit": TABLES["plan_benefit"][:2]}
    assert read() == left
