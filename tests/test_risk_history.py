import pytest

from tables import assert_same_rows, sf_dir
from trialscope.plans import risk_history as rh


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_history_equals_reference_sql(spark, scale):
    d = sf_dir(scale)
    assert_same_rows(rh.risk_run_history(spark, d), rh.RISK_RUN_HISTORY_SQL, d)


def test_channels_that_differ_in_case_or_spaces_come_back(spark, tmp_path):
    channels = ["Email", "email", " email", "a=b, c", None, "é"]
    for part in (channels[:3], channels[2:]):
        rows = spark.createDataFrame([(i, 0.5, c) for i, c in enumerate(part)], "user_uid long, churn_prob double, sub_utm_channel string")
        rh.store_run(rows, f"{tmp_path}/run_ts={len(part)}")
    stored = spark.read.option("mergeSchema", True).parquet(str(tmp_path))
    got = stored.select("run_ts", "user_uid", rh.restored_channel(stored.columns)).collect()
    assert {tuple(r) for r in got} == {(len(p), i, c) for p in (channels[:3], channels[2:]) for i, c in enumerate(p)}
