"""Uploads lacking columns are completed before the usual rules apply."""

import datetime as dt

from debitflow.operators import cleaning as C
from debitflow.sources import uploads as U


def test_scheduled_upload_without_ids_and_fields(spark, tmp_path):
    path = str(tmp_path / "upload.csv")
    rows = [("M1", "250.5", "2026-06-15", "2026-06-01 10:00:00"),
            ("M2", "90", "", "2026-06-01 09:00:00"),
            ("M1", "-5", "2026-06-16", "2026-06-01 11:00:00")]
    spark.createDataFrame(rows, "merchant_id string, payment_amount string, payment_date string, "
                                "submitted_at string").coalesce(1).write.option("header", "true").csv(path)
    done = U.complete_scheduled_upload(U.read_upload(spark, path))
    got = {r.merchant_id + r.payment_amount.__str__(): r for r in done.collect()}
    assert got["M290.0"].payment_id == "UPCOMING-00001" and got["M290.0"].customer_id == "NEW-C0001"
    assert got["M1250.5"].payment_id == "UPCOMING-00002"
    filled = {r.payment_id: r for r in C.fill_upload_defaults(done).collect()}
    assert filled["UPCOMING-00001"].payment_date == dt.date(2026, 1, 1)
    assert filled["UPCOMING-00002"].day_of_week == "Monday"
    assert filled["UPCOMING-00003"].payment_amount == -5.0


def test_scored_upload_with_only_a_score(spark):
    up = spark.createDataFrame([("P1", "m-1", 42.0), ("P2", "m-1", None)],
                               "payment_id string, model_version string, risk_score double")
    out = {r.payment_id: r for r in C.normalise_scored_uploads(U.complete_scored_upload(up)).collect()}
    assert out["P1"].risk_probability == 0.42 and out["P1"].payment_date == dt.date(2026, 1, 5)
    assert out["P2"].risk_probability is None and out["P2"].risk_score is None
