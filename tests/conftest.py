import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from shoplens.operators.skew import MIN_HOT_ROWS_CONF
from shoplens.session import create_local_session, session_settings
from tests import odd_feeds
from tests.support import write_rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = create_local_session(
        settings={
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Results must not depend on the session time zone, so test with an unusual UTC offset.
            "spark.sql.session.timeZone": "America/St_Johns",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def small_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd")
    for feed, rows in odd_feeds.all_feeds():
        write_rows(feed.path(str(data_dir)), feed, rows[::-1])
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for feed, _ in odd_feeds.all_feeds():
        write_rows(feed.path(str(data_dir)), feed, [])
    return str(data_dir)


@pytest.fixture
def split_hot_keys(spark):
    """Lower the hot-key threshold so that small inputs exercise the skew-handling code paths."""
    with session_settings(spark, {MIN_HOT_ROWS_CONF: "1"}):
        yield


@pytest.fixture(params=["whole keys", "split keys"])
def either_path(request):
    if request.param == "split keys":
        request.getfixturevalue("split_hot_keys")


@pytest.fixture(scope="module")
def background():
    pool = ThreadPoolExecutor(max_workers=6)
    yield pool, {}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def side_by_side(spark, request, background):
    """Run a check concurrently for all selected cases of a test, since small Spark jobs are mostly idle.

    Each check receives its own SparkSession and the case's parameters; each case reports its own result.
    """
    pool, futures = background

    def run(check):
        if request.node not in futures:
            for item in request.session.items:
                if item.function is request.function:
                    futures[item] = pool.submit(
                        check, spark.newSession(), **item.callspec.params
                    )
        return futures[request.node].result()

    return run
