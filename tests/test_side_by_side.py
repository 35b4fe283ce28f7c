"""Validation suites do not wait for each other."""

import threading

from ledgerlake.plans import suites


def test_suites_run_at_the_same_time_and_keep_their_order(monkeypatch):
    both = threading.Barrier(2, timeout=10)
    monkeypatch.setattr(suites, "SUITES", {name: lambda wh, name=name: (both.wait(), name)[1] for name in ("first", "second")})
    assert suites.run_all(None) == ["first", "second"]
