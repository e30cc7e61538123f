import os
import tempfile

import pytest

from trialscope.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="trialscope-tests-")
    session = build_session("local[*]", "trialscope-tests", shuffle_partitions=8,
                            extra_conf={"spark.driver.memory": "6g",
                                        "spark.checkpoint.dir": os.path.join(scratch, "checkpoints")})
    session.sparkContext.setLogLevel("ERROR")
    yield session
