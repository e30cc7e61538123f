import os
import tempfile

import pytest

from tables import assert_same_rows, sf_dir
from trialscope.plans import feature_pipeline as fp


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_feature_table_matches_reference_sql(spark, scale):
    d = sf_dir(scale)
    assert_same_rows(fp.trial_feature_table(spark, d), fp.TRIAL_FEATURE_TABLE_SQL, d)


def test_stage_handoff_keeps_rows_and_types(spark):
    d = sf_dir("sf0.001")
    out = tempfile.mkdtemp(prefix="stage-")
    first = fp.stage_handoff_roundtrip(spark, d, os.path.join(out, "a"))
    assert first.dtypes == [("user_uid", "bigint"), ("success", "int"), ("feature", "string"),
                            ("value", "double")]
    n_first = first.count()
    again = fp.stage_handoff_roundtrip(spark, d, os.path.join(out, "a"))
    assert again.count() == n_first
    assert_same_rows(again, fp.STAGE_HANDOFF_ROUNDTRIP_SQL, d)
