"""Look up a query function by name across the job modules."""

import importlib

MODULES = [
    "editpulse.plans.sessions",
    "editpulse.plans.reports",
    "editpulse.plans.records",
    "editpulse.plans.feed",
    "editpulse.plans.topics",
    "editpulse.plans.watermarks",
    "editpulse.plans.streams",
    "editpulse.plans.jobs",
]


def find_query(name):
    for mod_name in MODULES:
        try:
            mod = importlib.import_module(mod_name)
        except ModuleNotFoundError:
            continue
        fn = getattr(mod, name, None)
        if callable(fn) and getattr(fn, "__module__", None) == mod_name:
            return fn
    raise LookupError(name)
