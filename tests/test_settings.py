"""Jobs on input that gives them nothing to write, and in sessions with few settings."""

import os
import shutil
import subprocess
import sys

from turnwise.operators.routing import load_phrases
from turnwise.plans import answer_jobs

TABLES = ("speech_hooks", "audio_fetches", "response_store", "agent_replies", "tts_renders", "hangup_phrases")


def test_answering_when_nothing_is_generated(spark, data_root, tmp_path):
    for name in TABLES:
        shutil.copy(f"{data_root}/sf0.001/{name}.parquet", tmp_path)
    empty = spark.read.parquet(f"{data_root}/sf0.001/agent_replies.parquet").limit(0)
    (tmp_path / "agent_replies.parquet").unlink()
    empty.write.parquet(str(tmp_path / "agent_replies.parquet"))
    outcomes = answer_jobs.answer_questions(spark, str(tmp_path))
    assert outcomes.count() and not outcomes.where("outcome = 'generated'").count()
    assert answer_jobs.upsert_response_store(spark, str(tmp_path)).count()


def test_a_session_with_only_an_output_folder(data_root, tmp_path):
    code = """
import sys
from pyspark.sql import SparkSession
from turnwise.plans import answer_jobs
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.turnwise.output.dir", sys.argv[2]).getOrCreate()
assert answer_jobs.cache_status_counts(spark, sys.argv[1]).count()
"""
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    (tmp_path / "conf").mkdir()
    env = os.environ | {"SPARK_CONF_DIR": str(tmp_path / "conf"), "PYTHONPATH": os.pathsep.join([root, os.environ.get("PYTHONPATH", "")])}
    subprocess.run([sys.executable, "-c", code, f"{data_root}/sf0.001", str(tmp_path / "out")], check=True, env=env, timeout=300)


def test_any_number_of_phrases(spark):
    phrases = spark.range(1500).selectExpr("concat('bye ', id) as phrase")
    assert len(load_phrases(phrases)) == 1500
