"""Models that Python workers keep from task to task."""

from __future__ import annotations

from collections.abc import Callable

_kept: dict[tuple, object] = {}


def keep_model(build: Callable, *given):
    """``build(*given)``, made once per Python worker and kept for its later tasks
    until one of them needs another.  A worker serves all stages of a pipeline in
    turn, and holds the model of one at a time."""
    key = (build, *given)
    if key not in _kept:
        _kept.clear()
        _kept[key] = build(*given)
    return _kept[key]
