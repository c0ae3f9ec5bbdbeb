"""Helpers for temporarily overriding the shared SparkSession's config and inspecting query execution."""

from contextlib import contextmanager


@contextmanager
def configured(spark, options):
    original_conf = {key: spark.conf.get(key, None) for key in options}
    for key, value in options.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def count_scanned_rows(df):
    """Run the query and return the total number of rows output by its file scans."""
    with configured(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (leaves.apply(i) for i in range(leaves.size()))
    return sum(
        scan.metrics().apply("numOutputRows").value()
        for scan in scans
        if scan.metrics().contains("numFiles")
    )
