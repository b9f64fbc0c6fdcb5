"""Listing jobs: read the tables under ``root`` and return the report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import reports as R
from ..sources.tables import read_table


# Reference SQL over the same tables, as plain views, for checking the jobs.
REGISTRATION_REPORT_SQL = """
SELECT r.id AS registration_id, r.created_at, r.admin_status, r.note, r.admin_note,
       c.id AS customer_id, c.full_name, c.phone, c.email, c.source AS customer_source,
       r.course_id, r.course_class_id,
       CASE WHEN r.course_id IS NOT NULL THEN 'Hạng ' || co.course_code
            WHEN r.course_class_id IS NOT NULL THEN 'Lớp ' || cl.class_name
            ELSE 'N/A' END AS course_name
FROM registrations r
JOIN customers c ON r.customer_id = c.id
LEFT JOIN courses co ON r.course_id = co.id
LEFT JOIN course_classes cl ON r.course_class_id = cl.id
ORDER BY r.created_at DESC, r.id DESC
LIMIT 1000
"""

REGISTRATIONS_BY_STATUS_SQL = """
SELECT r.id, r.created_at, r.admin_status, r.note, r.admin_note, c.full_name, c.phone, c.email,
       r.course_id, r.course_class_id
FROM registrations r JOIN customers c ON r.customer_id = c.id
WHERE r.admin_status = 'new'
ORDER BY r.created_at DESC, r.id DESC
LIMIT 200
"""

CONSULTATION_REPORT_SQL = """
SELECT q.id, q.created_at, q.updated_at, q.admin_status, q.topic, q.message, q.admin_note,
       c.full_name, c.phone, c.email, q.course_id, co.course_name, co.course_code
FROM consultations q
JOIN customers c ON q.customer_id = c.id
LEFT JOIN courses co ON q.course_id = co.id
ORDER BY q.created_at DESC, q.id DESC
LIMIT 200
"""

CLASS_DETAILS_SQL = """
SELECT k.id, k.class_code, k.class_name, co.course_code, co.course_name,
       st.full_name AS teacher_name, k.start_date, k.end_date, k.capacity, k.enrolled,
       k.capacity - k.enrolled AS available_seats, k.status, k.schedule_note
FROM course_classes k
LEFT JOIN courses co ON k.course_id = co.id
LEFT JOIN staff_accounts st ON k.teacher_id = st.id
ORDER BY k.start_date DESC NULLS LAST, k.id DESC
"""

PENDING_CONSULTATIONS_SQL = """
SELECT q.id, q.customer_id, c.full_name, c.phone, c.email, q.course_id, co.course_name,
       q.topic, q.message, q.admin_status, q.created_at
FROM consultations q
LEFT JOIN customers c ON q.customer_id = c.id
LEFT JOIN courses co ON q.course_id = co.id
WHERE q.admin_status IN ('new', 'contacted', 'scheduled')
ORDER BY q.created_at, q.id
"""

PENDING_REGISTRATIONS_SQL = """
SELECT r.id, r.customer_id, c.full_name, c.phone, c.email, r.course_id, co.course_name,
       r.course_class_id, cl.class_name, r.registration_type, r.note, r.admin_status,
       r.created_at
FROM registrations r
LEFT JOIN customers c ON r.customer_id = c.id
LEFT JOIN courses co ON r.course_id = co.id
LEFT JOIN course_classes cl ON r.course_class_id = cl.id
WHERE r.admin_status IN ('new', 'contacted', 'in_progress')
ORDER BY r.created_at, r.id
"""

ACTIVE_COURSES_SQL = """
SELECT id, course_code, course_name, slug, description
FROM courses WHERE is_active
ORDER BY course_code COLLATE "binary", id
"""

LIST_CLASSES_SQL = """
SELECT id, course_id, class_name, start_date, end_date, schedule_note, capacity, status
FROM course_classes
ORDER BY start_date ASC NULLS FIRST, id
"""

RECENT_CUSTOMERS_SQL = """
SELECT id, full_name, phone, email, source, created_at, updated_at
FROM customers
ORDER BY created_at DESC, id DESC
LIMIT 1000
"""


def _t(spark, root, name):
    return read_table(spark, root, name)


def registration_report(spark: SparkSession, root: str, limit: int | None = 1000) -> DataFrame:
    return R.registration_report(_t(spark, root, "registrations"), _t(spark, root, "customers"),
                                 _t(spark, root, "courses"), _t(spark, root, "course_classes"),
                                 limit=limit)


def registrations_by_status(spark: SparkSession, root: str, status: str = "new",
                            limit: int | None = 200) -> DataFrame:
    return R.registrations_by_status(_t(spark, root, "registrations"),
                                     _t(spark, root, "customers"), status=status, limit=limit)


def consultation_report(spark: SparkSession, root: str, status: str = "all",
                        limit: int | None = 200) -> DataFrame:
    return R.consultation_report(_t(spark, root, "consultations"), _t(spark, root, "customers"),
                                 _t(spark, root, "courses"), status=status, limit=limit)


def class_details(spark: SparkSession, root: str) -> DataFrame:
    return R.class_details(_t(spark, root, "course_classes"), _t(spark, root, "courses"),
                           _t(spark, root, "staff_accounts"))


def pending_consultations(spark: SparkSession, root: str) -> DataFrame:
    return R.pending_consultations(_t(spark, root, "consultations"),
                                   _t(spark, root, "customers"), _t(spark, root, "courses"))


def pending_registrations(spark: SparkSession, root: str) -> DataFrame:
    return R.pending_registrations(_t(spark, root, "registrations"),
                                   _t(spark, root, "customers"), _t(spark, root, "courses"),
                                   _t(spark, root, "course_classes"))


def active_courses(spark: SparkSession, root: str) -> DataFrame:
    return R.active_courses(_t(spark, root, "courses"))


def list_classes(spark: SparkSession, root: str, course_id: int | None = None) -> DataFrame:
    return R.list_classes(_t(spark, root, "course_classes"), course_id=course_id)


def recent_customers(spark: SparkSession, root: str, limit: int | None = 1000) -> DataFrame:
    return R.recent_customers(_t(spark, root, "customers"), limit=limit)
