import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from requestlens.config import RAW_COLUMNS


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("requestlens-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "4")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="requestlens-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="requestlens-test-")


# A made-up base request: created 03/04/2019 09:00 AM, closed 11:30 AM, a noise
# complaint in Brooklyn. Tests change single fields of it.
BASE_ROW = {
    "unique_key": "1",
    "created_date": "03/04/2019 09:00:00 AM",
    "closed_date": "03/04/2019 11:30:00 AM",
    "agency": "NYPD",
    "agency_name": "Police",
    "complaint_type": "Noise",
    "incident_zip": "11201",
    "city": "Brooklyn",
    "borough": "Brooklyn",
    "status": "Closed",
    "open_data_channel_type": "PHONE",
    "latitude": "40.69",
    "longitude": "-73.99",
}


def raw_frame(spark, rows):
    """Raw export rows (41 text columns) from partial dicts laid over BASE_ROW."""
    full = []
    for i, changes in enumerate(rows):
        row = dict(BASE_ROW, unique_key=str(i + 1))
        row.update(changes)
        full.append(tuple(row.get(c) for c in RAW_COLUMNS))
    schema = ", ".join(f"{c} string" for c in RAW_COLUMNS)
    return spark.createDataFrame(full, schema)
