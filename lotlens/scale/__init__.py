"""DataFrame utilities that keep results exact and partitions balanced under data skew."""

from pyspark.sql import DataFrame

TASK_ROWS_SETTING = "spark.lotlens.taskRows"
DEFAULT_TASK_ROWS = 250_000


def task_rows(df: DataFrame) -> int:
    """Return the maximum number of rows from one group to process in a single task. Larger groups are split."""
    return int(df.sparkSession.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
