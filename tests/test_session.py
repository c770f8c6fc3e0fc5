"""Work folders come from the session's shared checkpoint folder."""

import os
import subprocess
import sys

from tradeflow.session import RECOMMENDED_CONF, checkpoint_root, new_run_folder


def test_run_folders_are_unique_and_below_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    a, b = new_run_folder(spark, "job"), new_run_folder(spark, "job")
    assert a != b and a.startswith(root + "/") and b.startswith(root + "/")


def test_recommended_settings_turn_on_adaptive_execution():
    assert RECOMMENDED_CONF["spark.sql.adaptive.enabled"] == "true"
    assert RECOMMENDED_CONF["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_a_local_session_without_the_setting_runs_jobs(tiny_dir, scratch):
    job = f"""
from pyspark.sql import SparkSession
from tradeflow.plans.streams import topic_read
from tradeflow.session import checkpoint_root
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
assert spark.conf.get("spark.checkpoint.dir", None) is None
print("rows", topic_read(spark, {tiny_dir!r}).count(), checkpoint_root(spark) == checkpoint_root(spark))
"""
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    # A process of its own with an empty folder of defaults, so that nothing sets it.
    env = {k: v for k, v in os.environ.items() if not k.startswith(("SPARK_", "PYSPARK_"))} | {"SPARK_CONF_DIR": scratch}
    done = subprocess.run([sys.executable, "-c", job], cwd=root, env=env, capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-2000:]
    count, same = done.stdout.split("rows ")[1].split()
    assert int(count) > 0 and same == "True"
