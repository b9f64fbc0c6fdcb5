import pytest

from enrolspark.plans import listings as L

from .compare import assert_same
from .conftest import duck

CASES = [
    ("registration_report", L.registration_report, L.REGISTRATION_REPORT_SQL),
    ("registrations_by_status", L.registrations_by_status, L.REGISTRATIONS_BY_STATUS_SQL),
    ("consultation_report", L.consultation_report, L.CONSULTATION_REPORT_SQL),
    ("class_details", L.class_details, L.CLASS_DETAILS_SQL),
    ("pending_consultations", L.pending_consultations, L.PENDING_CONSULTATIONS_SQL),
    ("pending_registrations", L.pending_registrations, L.PENDING_REGISTRATIONS_SQL),
    ("active_courses", L.active_courses, L.ACTIVE_COURSES_SQL),
    ("list_classes", L.list_classes, L.LIST_CLASSES_SQL),
    ("recent_customers", L.recent_customers, L.RECENT_CUSTOMERS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("where", ["root", "odd"])
def test_listing_matches_sql(spark, request, name, job, sql, where):
    d = request.getfixturevalue(where)
    assert_same(job(spark, d), duck(d), sql, ordered=True)


def test_report_labels(spark, root):
    rows = L.registration_report(spark, root, limit=None).collect()
    labels = {r.course_name.split(" ")[0] if r.course_name else None for r in rows}
    assert "Hạng" in labels and "N/A" in labels


def test_bad_status_rejected(spark, root):
    with pytest.raises(ValueError):
        L.registrations_by_status(spark, root, status="all")
    with pytest.raises(ValueError):
        L.consultation_report(spark, root, status="New")
