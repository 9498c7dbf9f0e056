"""The coinsurance scale report: on made-up rows and against reference SQL."""

from __future__ import annotations

import pytest

from sheetmart.plans import diagnostics as diag
from sheetmart.plans.model_sql import COINSURANCE_SCALE_SQL
from tests.conftest import duck, rows_of


def test_coinsurance_scale_on_made_up_rows(spark):
    stated = {
        "Fractions": [0.2, 1.0, 0.5, None],
        "Percents": [20.0, 20.0, 0.0],
        "Both": [0.8, 80.0],
        "Neither": [None, -0.1, 0.0, float("nan")],
        None: [0.3],
    }
    rows = [(name, value) for name, values in stated.items() for value in values]
    rows += [(" Fractions\u00a0", 0.1), ("\t", 0.4)]
    sheet = spark.createDataFrame(rows, "carrier_name string, coinsurance double")
    got = {r[0]: tuple(r[1:]) for r in diag.coinsurance_scale(sheet).collect()}
    # rows, stated, fractions, percents, zeros, negatives, largest, scale
    assert got == {
        "Fractions": (5, 4, 4, 0, 0, 0, 1.0, "fraction"),
        "Percents": (3, 3, 0, 2, 1, 0, 20.0, "percent"),
        "Both": (2, 2, 1, 1, 0, 0, 80.0, "mixed"),
        "Neither": (4, 2, 0, 0, 1, 1, 0.0, "unknown"),
        None: (2, 2, 2, 0, 0, 0, 0.4, "fraction"),
    }


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_coinsurance_scale_matches_reference_sql(spark, data_dir, tables):
    from sheetmart.plans import runs

    folder = f"{data_dir}/{tables}"
    got = runs.benefit_coinsurance_scale(spark, folder)
    expected = duck(folder, ["plan_benefit_sheet"]).execute(COINSURANCE_SCALE_SQL).fetchall()
    assert rows_of(got.collect()) == rows_of(expected)
    assert len(expected) > 0
