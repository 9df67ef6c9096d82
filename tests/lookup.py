"""Find a query function by name across the plan modules."""

from __future__ import annotations

import importlib

MODULES = ["explore", "modeling", "ingest", "selection", "approx", "recommender", "scoring"]


def find(name: str):
    for m in MODULES:
        try:
            mod = importlib.import_module(f"reelstats.plans.{m}")
        except ModuleNotFoundError:
            continue
        fn = getattr(mod, name, None)
        if callable(fn):
            return fn
    return None
