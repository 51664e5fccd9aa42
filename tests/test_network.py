"""The network's gradient, its solver, and how prepared rows are spread over tasks."""

import numpy as np
from pyspark.sql import functions as F
from gavel.plans import training as T

LAYERS = [3, 5, 4, 2]


def test_many_rows_in_one_partition_are_spread_over_tasks(spark):
    rows = T.spread(spark.range(4 * T.ROWS_PER_TASK, numPartitions=1))
    sizes = [r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) == 4 and max(sizes) < 1.2 * T.ROWS_PER_TASK
