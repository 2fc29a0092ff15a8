"""All named queries, by name, for the command line and for lookups."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from roadwatch.plans import accidents, approx, enforcement, history, ingest, jobs, reports, vehicles, words, zones

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = [history, ingest, reports, vehicles, accidents, enforcement, zones, words, approx, jobs]
_HELPERS = {"ingest_lines", "with_lateness", "arrival_second", "sort_spread", "sort_stationary_export",
            "run_telematics", "output_counts", "parse_text_feed"}


def batch_queries() -> dict[str, Query]:
    """Every batch query taking ``(spark, tables_dir)``, by name."""
    import inspect

    found: dict[str, Query] = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_") or name in _HELPERS:
                continue
            params = list(inspect.signature(fn).parameters)
            if params == ["spark", "tables_dir"]:
                found[name] = fn
    return dict(sorted(found.items()))
