"""Plan checks: pruned scans, pushed filters, no Python in the relational jobs."""

from enrolspark.plans import listings


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_scans_are_pruned(spark, root):
    plan = _plan(listings.registration_report(spark, root))
    assert "contacted_at" not in plan  # unused registration columns are never read
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_status_filter_reaches_scan(spark, root):
    plan = _plan(listings.registrations_by_status(spark, root))
    assert "PushedFilters: [IsNotNull(admin_status), EqualTo(admin_status,new)" in plan


def test_catalogue_joins_broadcast(spark, root):
    plan = _plan(listings.class_details(spark, root))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
