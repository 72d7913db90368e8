"""The command line runs a streaming job over file topics and the batch report."""

from __future__ import annotations

import os
import shutil

from motorlens.__main__ import main
from motorlens.plans import queries
from tests.compare import normalise


def test_report(spark, tables_root, tmp_path):
    folder = os.path.join(tables_root, "odd")
    main(["report", "--raw-listings", os.path.join(folder, "dealer_listings.parquet"),
          "--raw-births", os.path.join(folder, "birth_counts.parquet"), "--raw-format", "parquet",
          "--staged", str(tmp_path / "staged"), "--results", str(tmp_path / "results")])
    assert os.path.exists(tmp_path / "staged" / "_SUCCESS")
    assert os.path.exists(tmp_path / "staged_quarantine" / "_SUCCESS")
    assert sorted(os.listdir(tmp_path / "results")) == sorted([
        "days_on_market", "depreciation_phases", "mileage_by_model_year", "model_price_history",
        "monthly_ad_volume", "msrp_discount", "price_curve", "relisting_counts", "seats_vs_births",
        "top_brand_per_year",
    ])
    for name in os.listdir(tmp_path / "results"):
        got = spark.read.parquet(str(tmp_path / "results" / name))
        want = getattr(queries, name)(spark, folder)
        assert got.columns == want.columns
        assert normalise([tuple(r) for r in got.collect()]) == normalise([tuple(r) for r in want.collect()]), name
