"""Jobs that write tables work in a plain local session, whichever way its work folder was set."""

from __future__ import annotations

import os
import subprocess
import sys

import pytest

REPOSITORY = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
NO_SETTING = """
from marketframe.session import build_session
spark = build_session(master="local[2]")
"""
FOLDER_ONLY = """
import tempfile
from pyspark.sql import SparkSession
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
spark.sparkContext.setCheckpointDir(tempfile.mkdtemp())
"""
WRITE = """
from marketframe.session import complete_address, fresh_dir, stored
assert stored(spark.range(7), "numbers").count() == 7
assert complete_address(spark, fresh_dir(spark, "x")).startswith("file:///")
"""


@pytest.mark.parametrize("setup", [NO_SETTING, FOLDER_ONLY])
def test_tables_are_written_without_settings(setup):
    done = subprocess.run([sys.executable, "-c", setup + WRITE], cwd=REPOSITORY, capture_output=True,
                          text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-3000:]
