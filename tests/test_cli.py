"""The command-line entry runs a job and writes its result."""

from __future__ import annotations

import os
import tempfile

import pytest

from accessgap.__main__ import JOBS, main


def test_cli_rejects_unknown_jobs():
    with pytest.raises(SystemExit):
        main(["no_such_job", "/nowhere"])
    assert "full_run" in JOBS and "stream_land_pages" in JOBS
