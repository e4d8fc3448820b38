"""Tests for the scratch table lifecycle, checked from outside the Spark application that wrote the tables."""

import subprocess
import sys
from pathlib import Path

import moodtide

APPLICATION_SCRIPT = """
import sys
from pyspark.sql import SparkSession
from moodtide.workspace import materialize

settings = {"spark.checkpoint.dir": sys.argv[1], "spark.ui.enabled": "false"}
spark = SparkSession.builder.master("local[1]").config(map=settings).getOrCreate()
print(materialize(spark.range(3), "numbers").inputFiles())
spark.stop()
"""


def test_application_deletes_only_its_own_scratch_tables_on_exit(tmp_path):
    other_app_file = tmp_path / "of-another-application.parquet"
    other_app_file.touch()
    command = [sys.executable, "-c", APPLICATION_SCRIPT, str(tmp_path)]
    root_dir = Path(moodtide.__file__).parent.parent
    result = subprocess.run(
        command, cwd=root_dir, capture_output=True, text=True, check=True, timeout=300
    )
    assert str(tmp_path) in result.stdout
    assert list(tmp_path.rglob("*.parquet")) == [other_app_file]
