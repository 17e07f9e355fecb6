"""Chains of report tables, each built by a query over given tables and earlier ones."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from coursetrack.plans.warehouse import Warehouse

BUILT, EMPTY, SKIPPED = "built", "empty", "skipped"


@dataclass(frozen=True)
class Step:
    """Replace ``table`` with the rows of ``query``, which names each table of ``reads`` in braces."""

    table: str
    query: str
    reads: tuple[str, ...]


def run_chain(wh: Warehouse, steps: list[Step], tables: dict[str, DataFrame]) -> DataFrame:
    """Run the steps in order: step, status and row_count for each.

    A step replaces its whole table, which is ``built`` if it has rows and ``empty`` if not.  A
    step that reads a table without rows is ``skipped``: its query doesn't run, its table
    keeps its earlier rows, and steps that read it are skipped too.  Row counts of all steps
    that ran are kept with the warehouse's other checks.
    """
    given = set(tables)
    for i, step in enumerate(steps):
        known = given | {s.table for s in steps[:i]}
        if missing := set(step.reads) - known:
            raise ValueError(f"{step.table} reads {', '.join(sorted(missing))}, which no earlier step builds")
    tables, filled, results = dict(tables), {}, []
    for step in steps:
        for name in step.reads:
            if name not in filled:
                filled[name] = not tables[name].isEmpty()
        if not all(filled[name] for name in step.reads):
            filled[step.table] = False
            results.append((step.table, SKIPPED, None))
            continue
        rows = wh.spark.sql(step.query, **{name: tables[name] for name in step.reads})
        wh.publish_report(step.table, rows)
        tables[step.table] = wh.report(step.table, rows.schema)
        count = tables[step.table].count()
        wh.record_checks({step.table: count})
        filled[step.table] = count > 0
        results.append((step.table, BUILT if count else EMPTY, count))
    return wh.spark.createDataFrame(results, "step string, status string, row_count bigint")
