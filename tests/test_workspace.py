"""Where jobs put their tables and checkpoints."""

import os
import subprocess
import sys

from trendlake.workspace import LakeLayout, new_run_folder, shared_root


def test_checkpoints_live_outside_every_table_folder():
    lake = LakeLayout("/lake/")
    tables = [lake.bronze, lake.silver, lake.gold("5m"), lake.gold("1h"), lake.quarantine]
    checkpoints = [lake.checkpoint(s) for s in ("ingest", "refine", "aggregate_5m", "aggregate_1h")]
    assert len(set(tables)) == len(tables) and len(set(checkpoints)) == len(checkpoints)
    assert not any(c.startswith(t + "/") for c in checkpoints for t in tables)
    assert lake.gold("5m") != lake.gold("1h")  # each streamed grain owns its sink folder


def test_run_folders_are_fresh_and_under_the_shared_root(spark):
    root = shared_root(spark)
    a, b = new_run_folder(spark, "job"), new_run_folder(spark, "job")
    assert a != b and a.startswith(root) and b.startswith(root)


WRITING_JOB = """
import sys
from pyspark.sql import SparkSession
from trendlake.plans.silver_jobs import rebuild_gold_batch
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
print("rows", rebuild_gold_batch(spark, sys.argv[1]).count() > 0)
"""


def test_a_local_session_needs_no_checkpoint_folder(data_root, tmp_path):
    """In a process of its own, without the machine's Spark settings."""
    env = {k: v for k, v in os.environ.items() if not k.startswith(("SPARK", "PYSPARK"))} | {"SPARK_CONF_DIR": str(tmp_path)}
    ran = subprocess.run([sys.executable, "-c", WRITING_JOB, f"{data_root}/sf0.001"], env=env, capture_output=True, text=True, timeout=300)
    assert "rows True" in ran.stdout, ran.stderr[-2000:]
