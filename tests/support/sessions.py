"""SparkSession helpers for tests."""

from contextlib import contextmanager

from wordfall.session import create_session


def create_local_session():
    session = create_session(
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@contextmanager
def override_conf(spark, values):
    """Temporarily override session config values, restoring the originals on exit."""
    original_values = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)
