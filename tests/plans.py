"""Lookup of the named query functions by name, for tests."""

from __future__ import annotations

import importlib

PLAN_MODULES = ["pointcount.plans.cleaning", "pointcount.plans.analyses",
                "pointcount.plans.star", "pointcount.plans.jobs"]


def find_plan(name: str):
    for module_name in PLAN_MODULES:
        try:
            module = importlib.import_module(module_name)
        except ModuleNotFoundError:
            continue
        fn = getattr(module, name, None)
        if callable(fn) and getattr(fn, "__module__", "") == module_name:
            return fn
    raise KeyError(name)
