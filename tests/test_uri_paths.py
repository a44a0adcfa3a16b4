"""Jobs on tables and a checkpoint folder that are named by URIs, in a session of
their own whose workers know the package only from Spark."""

import os
import subprocess
import sys

SCRIPT = """
import sys
sys.path.insert(0, sys.argv[1])
from pyspark.sql import SparkSession
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "2").config("spark.checkpoint.dir", "file://" + sys.argv[3]).getOrCreate())
import estimark.jobs as jobs
from estimark.streaming.jobs import stream_estimate_requests
tables = "file://" + sys.argv[2]
assert jobs.score_supplied_model(spark, tables).count() > 0
assert stream_estimate_requests(spark, tables).count() > 0
print("both ran")
"""


def test_uri_paths(sf_small, tmp_path):
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", SCRIPT, root, sf_small, str(tmp_path)], cwd=tmp_path, env=env, capture_output=True, text=True)
    assert "both ran" in done.stdout, done.stderr[-2000:]
