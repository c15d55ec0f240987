"""Run identity: one id and one clock per job run."""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import datetime, timezone


@dataclass(frozen=True)
class Run:
    """A job run: its id ('yyyyMMddTHHmmssZ-' + 8 hex digits) and its time.

    The time is taken once and attached as a literal, so every row the run
    writes, its log row and its run record carry the same value.
    """

    run_id: str
    at: datetime


def new_run(run_id: str | None = None, at: datetime | None = None) -> Run:
    """Make a run; the caller may supply the id and the time (tests, reruns)."""
    when = at or datetime.now(timezone.utc)
    if when.tzinfo is None:
        when = when.replace(tzinfo=timezone.utc)
    rid = run_id or f"{when.strftime('%Y%m%dT%H%M%SZ')}-{uuid.uuid4().hex[:8]}"
    return Run(rid, when)
