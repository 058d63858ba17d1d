"""Plan checks: no job plans a cartesian product or a nested-loop join."""

from __future__ import annotations

import importlib
import inspect
import pkgutil

import pytest

import tomekit.plans as plans

# Modules whose functions need user callables or write stored tables.
SKIP_MODULES = {"tomekit.plans.jobs", "tomekit.plans.baselines", "tomekit.plans.sql"}


def _plan_functions():
    found = []
    for mod in pkgutil.iter_modules(plans.__path__):
        name = f"tomekit.plans.{mod.name}"
        if name in SKIP_MODULES:
            continue
        module = importlib.import_module(name)
        for fname, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != name or fname.startswith("_"):
                continue
            sig = inspect.signature(fn)
            params = list(sig.parameters)
            if sig.return_annotation not in ("DataFrame",):
                continue
            if params[:2] == ["spark", "root"] and all(
                    p.default is not inspect.Parameter.empty for p in inspect.signature(fn).parameters.values()
                    if p.name not in ("spark", "root")):
                found.append((name, fname, fn))
    return found


@pytest.mark.parametrize("fn", [f for _, _, f in _plan_functions()], ids=[f"{m}.{n}" for m, n, _ in _plan_functions()])
def test_no_cartesian_plans(fn, spark, tiny):
    df = fn(spark, tiny)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
