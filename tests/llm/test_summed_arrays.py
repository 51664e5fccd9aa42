"""Arrays of all tasks are added up without a second Python worker per core."""

import os
import subprocess
import sys

# A session of its own, as other tests may have left workers behind.
JOB = """
import os
import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from gavel.llm.texts import summed

spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()

def one(batches):
    rows = sum(batch.num_rows for batch in batches)
    yield pa.record_batch({"values": pa.array([np.full(6, rows, float).tobytes()], pa.binary())})

total = summed(spark.range(60, numPartitions=20).mapInArrow(one, "values binary"), (3, 2))
assert np.array_equal(total, np.full((3, 2), 60.0))
assert not summed(spark.range(0).selectExpr("CAST(NULL AS BINARY) AS values"), (2,)).any()
parents = {}
for process in filter(str.isdigit, os.listdir("/proc")):
    try:
        with open(f"/proc/{process}/stat") as stat, open(f"/proc/{process}/cmdline") as command:
            if "pyspark.daemon" in command.read():
                parents[int(process)] = int(stat.read().rsplit(")", 1)[1].split()[1])
    except OSError:
        pass
java = spark._jvm.java.lang.ProcessHandle.current().pid()
daemons = [process for process, parent in parents.items() if parent == java]
print("workers", sum(parent in daemons for parent in parents.values()))
"""


def test_a_core_keeps_one_python_worker():
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    path = os.pathsep.join([root, os.environ.get("PYTHONPATH", "")])
    done = subprocess.run([sys.executable, "-c", JOB], env=os.environ | {"PYTHONPATH": path}, capture_output=True,
                          text=True, timeout=120)
    assert done.stdout.split()[-2:] == ["workers", "1"], done.stdout + done.stderr
