"""Run test files in parallel worker processes, since a Spark job on a few rows barely uses one core.

``TEST_WORKERS`` sets the worker count. Setting it to 1 or selecting a single file runs all tests in this process.
"""

import json
import os
import subprocess
import sys
import tempfile
import time
from collections import defaultdict
from pathlib import Path

import pytest

# Environment variable set only in workers: the shared directory where they claim test files and write reports.
_SHARED_FOLDER = "TEST_WORKERS_FOLDER"


def pytest_runtestloop(session: pytest.Session) -> bool | None:
    items_by_file = defaultdict(list)
    for item in session.items:
        items_by_file[item.path].append(item)
    if _SHARED_FOLDER in os.environ:
        _run_worker(
            session,
            sorted(items_by_file.values(), key=len, reverse=True),
            Path(os.environ[_SHARED_FOLDER]),
        )
        return True
    num_workers = min(
        int(os.environ.get("TEST_WORKERS", min(os.cpu_count() // 2, 4))),
        len(items_by_file),
    )
    if (
        num_workers < 2
        or session.testsfailed
        or session.config.option.collectonly
        or session.config.option.usepdb
    ):
        return None
    _supervise_workers(
        session, num_workers, Path(tempfile.mkdtemp(prefix="test-workers-"))
    )
    return True


def pytest_runtest_logreport(report: pytest.TestReport) -> None:
    if _SHARED_FOLDER in os.environ:
        with open(
            Path(os.environ[_SHARED_FOLDER], f"{os.getpid()}.reports"), "a"
        ) as report_file:
            print(json.dumps(report._to_json()), file=report_file)


def _run_worker(
    session: pytest.Session, items_per_file: list[list[pytest.Item]], shared_dir: Path
) -> None:
    for file_index, items in enumerate(items_per_file):
        try:
            (shared_dir / f"{file_index}.claimed").touch(exist_ok=False)
        except FileExistsError:
            continue
        # Pass the session as the last test's nextitem so that only session-scoped fixtures survive teardown.
        for item, next_item in zip(items, [*items[1:], session]):
            session.config.hook.pytest_runtest_protocol(item=item, nextitem=next_item)


def _supervise_workers(session: pytest.Session, count: int, shared_dir: Path) -> None:
    """Start the workers and forward their reports so that the results appear as a single pytest run."""
    invocation = session.config.invocation_params
    workers = []
    for worker_id in range(count):
        command = [
            sys.executable,
            "-m",
            "pytest",
            *invocation.args,
            f"--basetemp={shared_dir}/{worker_id}",
        ]
        with open(shared_dir / f"{worker_id}.log", "w") as log:
            environment = os.environ | {_SHARED_FOLDER: str(shared_dir)}
            workers.append(
                subprocess.Popen(
                    command, cwd=invocation.dir, env=environment, stdout=log, stderr=log
                )
            )
    line_offsets = defaultdict(int)
    finished_ids = set()
    running = True
    try:
        while running:
            time.sleep(1)
            running = any(worker.poll() is None for worker in workers)
            for path in shared_dir.glob("*.reports"):
                for line in path.read_text().split("\n")[line_offsets[path] : -1]:
                    report = pytest.TestReport._from_json(json.loads(line))
                    session.config.hook.pytest_runtest_logreport(report=report)
                    line_offsets[path] += 1
                    if report.when == "teardown":
                        finished_ids.add(report.nodeid)
            if session.shouldfail:
                raise session.Failed(session.shouldfail)
    finally:
        for worker in workers:
            worker.terminate()
    for item in session.items:
        if item.nodeid not in finished_ids:
            message = f"no worker finished this test; see the logs in {shared_dir}"
            failure_report = pytest.TestReport(
                item.nodeid, item.location, {}, "failed", message, "call"
            )
            session.config.hook.pytest_runtest_logreport(report=failure_report)
