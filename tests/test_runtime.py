"""Test background job execution with ``run_ahead``."""

import threading
import time

import pytest

from tillhouse.runtime import run_ahead


def test_background_job_error_is_raised_after_earlier_results(spark):
    job_failed, consumed = threading.Event(), []

    def job(job_id: int) -> int:
        if job_id == 2:
            job_failed.set()
            raise ValueError(job_id)
        return job_id

    with pytest.raises(ValueError), run_ahead(spark, job, range(4)) as results:
        for result in results:
            assert job_failed.wait(timeout=30)
            consumed.append(result)
    assert consumed == [0, 1]


def test_context_exit_waits_for_running_jobs_and_cancels_pending_jobs(spark):
    started, finished = [], []

    def job(job_id: int) -> None:
        started.append(job_id)
        time.sleep(0.05)
        finished.append(job_id)

    with run_ahead(spark, job, range(1000)) as results:
        next(results)
    assert started == finished and len(started) < 1000
