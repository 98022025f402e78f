import tempfile

import pytest


@pytest.fixture(scope="session")
def spark():
    from graphloom.session import builder

    ck = tempfile.mkdtemp(prefix="graphloom-test-")
    s = (builder("graphloom-tests", master="local[4]", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.checkpoint.dir": ck,
        "spark.driver.memory": "4g",
    }).getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()
