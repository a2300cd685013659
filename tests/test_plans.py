"""Physical plans: no Python UDFs, date filters reach the scan, no cartesian products."""

import contextlib
import datetime as dt
import io
import os

import pytest

from bahi.operators import ledger
from bahi.plans import jobs
from tests.books import books


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize("name", ["income_statement", "cash_flow", "tax_position", "gstr2"])
def test_date_filters_are_pushed(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.01")))
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date" in plan


def _nodes(plan):
    """The nodes of an executed plan, through its adaptive stages."""
    yield plan
    kind = plan.getClass().getSimpleName()
    if kind == "AdaptiveSparkPlanExec":
        yield from _nodes(plan.executedPlan())
    elif kind.endswith("QueryStageExec"):
        yield from _nodes(plan.plan())
    else:
        for i in range(plan.children().size()):
            yield from _nodes(plan.children().apply(i))


def test_sparse_payment_ids_do_not_pass_through_one_task(spark):
    start = dt.datetime(2025, 4, 1)
    paid = {i * 1_000_003: start + dt.timedelta(days=i * 37 % 101 + i // 4) for i in range(400)}
    audit = ledger.payment_audit(books(spark, payments=[
        {"id": i, "kind": "bill", "document_id": 1, "paid_at": at} for i, at in paid.items()]))
    late = {r["id"]: r["late_arrival"] for r in audit.collect()}
    latest, expected = start, {}
    for i, at in paid.items():
        expected[i], latest = latest > at, max(latest, at)
    assert late == expected
    single = [n.metrics().apply("shuffleRecordsWritten").value() for n in _nodes(audit._jdf.queryExecution().executedPlan())
              if n.getClass().getSimpleName() == "ShuffleExchangeExec" and n.outputPartitioning().toString() == "SinglePartition"]
    assert single and max(single) <= int(spark.conf.get("spark.sql.shuffle.partitions"))
