import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from supplyspark.session import build_session

    session = build_session("local[8]", app_name="supplyspark-tests", **{
        "spark.sql.shuffle.partitions": "8", "spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="supplyspark-test-warehouse-")})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="supplyspark-test-checkpoints-"))
    yield session


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="supplyspark-test-")
