import os
import subprocess
import sys
from pathlib import Path

REPO = Path(__file__).resolve().parents[1]

SCRIPT = """
import sys
sys.path.insert(0, {repo!r})
from pyspark.sql import SparkSession
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
from civiclean.session import scratch_root, materialize
first = scratch_root(spark)
assert first == scratch_root(spark), "the scratch folder must stay the same"
print(materialize(spark.range(5), "probe").count())
"""


def test_local_session_without_checkpoint_setting_gets_a_scratch_folder(tmp_path):
    env = dict(os.environ, SPARK_CONF_DIR=str(tmp_path))
    out = subprocess.run([sys.executable, "-c", SCRIPT.format(repo=str(REPO))], env=env, capture_output=True,
                         text=True, timeout=300)
    assert out.returncode == 0, out.stderr[-2000:]
    assert out.stdout.strip().splitlines()[-1] == "5"
