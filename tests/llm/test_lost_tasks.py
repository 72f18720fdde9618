"""Test that the text jobs recover from Python task failures on workers without this package installed."""

import os
import subprocess
import sys
from pathlib import Path


def test_task_retries_do_not_change_results(small, tmp_path):
    repo_root = str(Path(__file__).resolve().parents[2])
    script = f"import sys; sys.path.insert(0, {repo_root!r}); from tests.llm.lost_tasks import main; main()"
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    command = [sys.executable, "-c", script, small, str(tmp_path / "shared")]
    result = subprocess.run(
        command, cwd=tmp_path, env=env, capture_output=True, text=True, timeout=900
    )
    assert result.returncode == 0, result.stderr[-3000:]
