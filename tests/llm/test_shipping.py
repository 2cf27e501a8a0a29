"""Test that model-fitting operators run on executors that do not have this package installed."""

import os
import subprocess
import sys
from pathlib import Path

import radiotrace

JOB_SCRIPT = f"""
import sys
sys.path.insert(0, {str(Path(radiotrace.__file__).parents[1])!r})
from radiotrace.llm import clustering, language, quality_classifier, whitening
from radiotrace.session import build_session

spark = build_session("local[2]", {{"spark.sql.shuffle.partitions": "2"}})
rows = spark.range(6).selectExpr(
    "id AS doc_id", "'some words' AS text", "'xx' AS lang", "id % 2 AS quality",
    "id AS vec_id", "array(id, id * id) AS embedding",
)
language.identify(rows, language.train(rows)).collect()
model = quality_classifier.train(quality_classifier.measure(rows), rows, n_frequencies=4)
quality_classifier.classify(rows, model).collect()
whitening.whiten(rows, whitening.fit(rows, 2)).collect()
clustering.k_means(rows, k=2, width=2, rounds=1).assignments.collect()
"""


def test_job_started_outside_repo_ships_code_to_executors(tmp_path):
    clean_env = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    subprocess.run(
        [sys.executable, "-c", JOB_SCRIPT],
        cwd=tmp_path,
        env=clean_env,
        check=True,
        timeout=600,
    )
