"""Default report ends do not depend on the time zone of the process."""

from __future__ import annotations

import json
import os
import subprocess
import sys

import pytest

from .conftest import data_dir

SCRIPT = """
import json, sys
from pyspark.sql import SparkSession, functions as F
from chainlens.plans import health, metrics, topic
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "2").config("spark.checkpoint.dir", sys.argv[2]).getOrCreate())
jobs = (topic.market_report, topic.total_report, health.health_report, health.metric_step_series, metrics.metric_select)
ends = []
for job in jobs:
    ends.append(list(job(spark, sys.argv[1]).agg(F.min(F.unix_micros("ts")), F.max(F.unix_micros("ts")), F.count("*")).first()))
print("RESULT" + json.dumps(ends))
"""


@pytest.fixture(scope="module")
def ends(tmp_path_factory):
    def run(zone: str):
        root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
        env = os.environ | {"TZ": zone, "PYTHONPATH": root}
        command = [sys.executable, "-c", SCRIPT, data_dir("sf0.001"), str(tmp_path_factory.mktemp("shared"))]
        out = subprocess.run(command, env=env, capture_output=True, text=True, timeout=300, check=True).stdout
        return json.loads(out.rpartition("RESULT")[2])

    return run


def test_same_rows_in_new_york_and_utc(ends):
    utc = ends("UTC")
    assert all(n for _, _, n in utc)
    assert ends("America/New_York") == utc
