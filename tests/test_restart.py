"""A stream continued by another application emits no row again and loses none."""

from __future__ import annotations

import subprocess
import sys
from pathlib import Path

REPOSITORY = Path(__file__).parent.parent


def test_a_later_application_resumes_the_stream(spark, sf001, tmp_path):
    for run in ("first", "second"):
        subprocess.run([sys.executable, "-m", "threadlens", "ingest_bronze_stream", sf001, "--master", "local[2]",
                        "--checkpoint-dir", str(tmp_path / run), "--lake-root", str(tmp_path / "lake"),
                        "--show", "0", "--output", str(tmp_path / f"{run}-rows")],
                       cwd=REPOSITORY, check=True, timeout=300)
    first, second = (spark.read.parquet(str(tmp_path / f"{run}-rows")) for run in ("first", "second"))
    assert first.count() and first.count() == second.count()
    # The second run found its checkpoint: every row is still that of the first load.
    assert first.exceptAll(second).count() == 0
