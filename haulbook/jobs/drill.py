"""Fault injection on real storage, to verify that a sync that crashes mid-write recovers with just a restart."""

from __future__ import annotations

from contextlib import suppress
from dataclasses import replace
from datetime import date

from haulbook.jobs.history import StoredHistory
from haulbook.jobs.sync import Sync
from haulbook.sources.storage import Commit


class _SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


class _CrashBeforeCommitTable(StoredHistory):
    def _publish(self, commit: Commit) -> None:
        raise _SimulatedCrash


def run_until_commit(sync: Sync, history: StoredHistory, run_date: date) -> None:
    """Run ``sync`` against ``history`` and simulate a crash after its files are written but before the commit."""
    with suppress(_SimulatedCrash):
        replace(sync, history=_CrashBeforeCommitTable(history.spark, history.path)).run(
            run_date
        )
