"""The command-line entry point runs a job by name and writes its result."""

from __future__ import annotations

import tempfile

from velotale.__main__ import jobs, main


def test_jobs_are_public_and_documented():
    found = jobs()
    assert "latest_ride_route" in found and not [n for n in found if n.startswith("_")]
    assert all((fn.__doc__ or "").strip() for fn in found.values())
