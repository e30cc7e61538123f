import os
import tempfile

import pytest

from tables import assert_same_rows, sf_dir
from trialscope.plans import io_jobs
from trialscope.sources.readers import read_inferred, read_tolerant


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (io_jobs.starts_validated_read, io_jobs.STARTS_VALIDATED_READ_SQL),
    (io_jobs.view_scan_validated, io_jobs.VIEW_SCAN_VALIDATED_SQL),
], ids=["starts_validated_read", "view_scan_validated"])
def test_matches_reference_sql(spark, job, sql, scale):
    d = sf_dir(scale)
    assert_same_rows(job(spark, d), sql, d)


def test_tolerant_read_skips_bad_lines(spark):
    # Made-up CSV lines, one with too many fields.
    d = tempfile.mkdtemp(prefix="csv-")
    with open(os.path.join(d, "a.csv"), "w") as fh:
        fh.write("a,b,c\n1,x,2.5\n2,y,3.5,extra,fields\n3,z,4.5\n")
    got = read_tolerant(spark, d, "a INT, b STRING, c DOUBLE").orderBy("a").collect()
    assert [(r["a"], r["b"], r["c"]) for r in got] == [(1, "x", 2.5), (3, "z", 4.5)]


def test_inferred_read_drops_index_and_parses_times(spark):
    # Made-up CSV with a saved index column.
    d = tempfile.mkdtemp(prefix="csv-")
    with open(os.path.join(d, "a.csv"), "w") as fh:
        fh.write("_c0,uid,create_time,amount\n0,5,2023-01-02 03:04:05,1.5\n"
                 "1,6,not a time,2.5\n")
    df = read_inferred(spark, d, "_c0")
    assert df.columns == ["uid", "create_time", "amount"]
    assert dict(df.dtypes)["create_time"] == "timestamp_ntz"
    rows = df.orderBy("uid").collect()
    assert str(rows[0]["create_time"]) == "2023-01-02 03:04:05"
    assert rows[1]["create_time"] is None
