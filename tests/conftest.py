import os
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, nullcontext

import pytest
from odd_tables import write_edge_case_tables

from seedcast.operators import genotypes, joins, ordering, sheets, tallies, tiles, vcf
from seedcast.session import build_session
from seedcast.storage import tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # The tests run thousands of tiny stages, which are fastest with the JVM's C1 compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a large UTC offset to verify that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[*, 2]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def sample_data_dir(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small_dir():
    return sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@contextmanager
def shrunk_limits(spark):
    """Lower every size limit so that small test inputs exercise the code paths for very large inputs."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(vcf, "BLOCK_LINES", 4)
        patch.setattr(genotypes, "CALLS_WORTH_PRUNING", 0)
        patch.setattr(tiles, "STRIPE_SAMPLES", 2)
        patch.setattr(joins, "BROADCAST_BYTES", 0)
        patch.setattr(joins, "ROWS_PER_SALT", 3)
        patch.setattr(joins, "SALTED_KEYS", 2)
        patch.setattr(joins, "FILTER_WORDS", 1)
        patch.setattr(ordering, "BUCKET_SPAN", 3)
        patch.setattr(sheets, "RECORDS_TOGETHER", 2)
        patch.setattr(tallies, "HELD_TOTALS", 10)
        patch.setattr(tables, "CHANGES_PER_COMPACTION", 2)
        patch.setattr(tables, "BUCKET_BYTES", 1)
        patch.setattr(tables, "MAX_BUCKETS", 3)
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
        yield
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


@pytest.fixture
def tight_limits(spark):
    with shrunk_limits(spark):
        yield


@pytest.fixture(scope="class")
def class_dir(request):
    """Return the data directory from the fixture named by the test class's `folder` attribute."""
    return request.getfixturevalue(request.cls.folder)


@pytest.fixture(scope="class")
def results(request, spark, class_dir):
    """Map each `job` in the class's selected tests to a future. Small jobs are mostly idle, so four run concurrently."""
    jobs = [
        item.callspec.params["job"]
        for item in request.session.items
        if item.cls is request.cls
    ]
    with (
        shrunk_limits(spark) if request.cls.shrink_limits else nullcontext()
    ), ThreadPoolExecutor(4) as pool:
        yield {
            job: pool.submit(lambda job: job(spark, class_dir).toArrow(), job)
            for job in jobs
        }
        pool.shutdown(cancel_futures=True)
