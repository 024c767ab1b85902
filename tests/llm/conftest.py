"""Fixture that runs a test with both lookup strategies: broadcast join and shuffle join."""

from __future__ import annotations

import pytest


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, monkeypatch):
    if request.param == "shuffled":
        monkeypatch.setattr("oddsmith.operators.joins.BROADCAST_BYTES", 0)
