"""Admin and public listings: joined reports, work queues and catalogues.

Every listing sorts on its time column and then on ``id`` in the same direction,
so ties (common on whole-second times) have one answer. A ``limit`` turns the
final sort into a per-partition top-k plus a small merge; ``limit=None`` lists
everything with a distributed sort.

Only the fixed catalogue tables (courses, staff accounts) carry a broadcast
hint; they do not grow with the data. Classes and customers grow, so their
joins are left to the planner and adaptive execution, which broadcasts them at
run time only when their measured size is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schema import CONSULTATION_STATUSES, REGISTRATION_STATUSES


def fixed_dim(df: DataFrame) -> DataFrame:
    """Broadcast a catalogue table whose size does not grow with the data."""
    return F.broadcast(df)


def top(df: DataFrame, order: list[Column], limit: int | None) -> DataFrame:
    """Sort, and keep the first ``limit`` rows unless ``limit`` is None."""
    out = df.orderBy(*order)
    return out if limit is None else out.limit(int(limit))


def course_label(course_id: Column, course_code: Column, class_id: Column,
                 class_name: Column) -> Column:
    """Report label: 'Hạng <code>' for a course, else 'Lớp <class>', else 'N/A'.

    A named course or class that does not exist gives null, as the SQL
    ``CONCAT`` with a missing right side does.
    """
    return (F.when(course_id.isNotNull(), F.concat(F.lit("Hạng "), course_code))
            .when(class_id.isNotNull(), F.concat(F.lit("Lớp "), class_name))
            .otherwise(F.lit("N/A")))


def registration_report_rows(registrations: DataFrame, customers: DataFrame,
                             courses: DataFrame, classes: DataFrame) -> DataFrame:
    """All report rows, unsorted: registrations with an existing customer."""
    r = registrations.alias("r")
    c = customers.select("id", "full_name", "phone", "email", "source").alias("c")
    co = fixed_dim(courses.select("id", "course_code")).alias("co")
    cl = classes.select("id", "class_name").alias("cl")
    j = (r.join(c, F.col("r.customer_id") == F.col("c.id"), "inner")
         .join(co, F.col("r.course_id") == F.col("co.id"), "left")
         .join(cl, F.col("r.course_class_id") == F.col("cl.id"), "left"))
    return j.select(
        F.col("r.id").alias("registration_id"), F.col("r.created_at"), F.col("r.admin_status"),
        F.col("r.note"), F.col("r.admin_note"), F.col("c.id").alias("customer_id"),
        F.col("c.full_name"), F.col("c.phone"), F.col("c.email"),
        F.col("c.source").alias("customer_source"), F.col("r.course_id"),
        F.col("r.course_class_id"),
        course_label(F.col("r.course_id"), F.col("co.course_code"), F.col("r.course_class_id"),
                     F.col("cl.class_name")).alias("course_name"))


def registration_report(registrations: DataFrame, customers: DataFrame, courses: DataFrame,
                        classes: DataFrame, limit: int | None = 1000) -> DataFrame:
    """Newest registrations with customer contacts and a course label."""
    rows = registration_report_rows(registrations, customers, courses, classes)
    return top(rows, [F.desc("created_at"), F.desc("registration_id")], limit)


def registrations_by_status(registrations: DataFrame, customers: DataFrame,
                            status: str = "new", limit: int | None = 200) -> DataFrame:
    """Newest registrations of one exact status with customer contacts."""
    if status not in REGISTRATION_STATUSES:
        raise ValueError(f"invalid status {status!r}")
    r = registrations.filter(F.col("admin_status") == F.lit(status)).alias("r")
    c = customers.select("id", "full_name", "phone", "email").alias("c")
    j = r.join(c, F.col("r.customer_id") == F.col("c.id"), "inner")
    out = j.select("r.id", "r.created_at", "r.admin_status", "r.note", "r.admin_note",
                   "c.full_name", "c.phone", "c.email", "r.course_id", "r.course_class_id")
    return top(out, [F.desc("created_at"), F.desc("id")], limit)


def consultation_report(consultations: DataFrame, customers: DataFrame, courses: DataFrame,
                        status: str = "all", limit: int | None = 200) -> DataFrame:
    """Newest advice requests with customer contacts and course."""
    if status != "all" and status not in CONSULTATION_STATUSES:
        raise ValueError(f"invalid status {status!r}")
    q = consultations
    if status != "all":
        q = q.filter(F.col("admin_status") == F.lit(status))
    q = q.alias("q")
    c = customers.select("id", "full_name", "phone", "email").alias("c")
    co = fixed_dim(courses.select("id", "course_name", "course_code")).alias("co")
    j = (q.join(c, F.col("q.customer_id") == F.col("c.id"), "inner")
         .join(co, F.col("q.course_id") == F.col("co.id"), "left"))
    out = j.select("q.id", "q.created_at", "q.updated_at", "q.admin_status", "q.topic",
                   "q.message", "q.admin_note", "c.full_name", "c.phone", "c.email",
                   "q.course_id", "co.course_name", "co.course_code")
    return top(out, [F.desc("created_at"), F.desc("id")], limit)


def class_details(classes: DataFrame, courses: DataFrame, staff: DataFrame) -> DataFrame:
    """Every class with course, teacher and free seats (negative when overbooked)."""
    k = classes.alias("k")
    co = fixed_dim(courses.select("id", "course_code", "course_name")).alias("co")
    st = fixed_dim(staff.select("id", "full_name")).alias("st")
    j = (k.join(co, F.col("k.course_id") == F.col("co.id"), "left")
         .join(st, F.col("k.teacher_id") == F.col("st.id"), "left"))
    out = j.select("k.id", "k.class_code", "k.class_name", "co.course_code", "co.course_name",
                   F.col("st.full_name").alias("teacher_name"), "k.start_date", "k.end_date",
                   "k.capacity", "k.enrolled",
                   (F.col("k.capacity") - F.col("k.enrolled")).alias("available_seats"),
                   "k.status", "k.schedule_note")
    return out.orderBy(F.desc_nulls_last("start_date"), F.desc("id"))


def pending_consultations(consultations: DataFrame, customers: DataFrame,
                          courses: DataFrame) -> DataFrame:
    """Advice requests still waiting for staff, oldest first, none dropped."""
    q = consultations.filter(F.col("admin_status").isin("new", "contacted", "scheduled")).alias("q")
    c = customers.select("id", "full_name", "phone", "email").alias("c")
    co = fixed_dim(courses.select("id", "course_name")).alias("co")
    j = (q.join(c, F.col("q.customer_id") == F.col("c.id"), "left")
         .join(co, F.col("q.course_id") == F.col("co.id"), "left"))
    out = j.select("q.id", "q.customer_id", "c.full_name", "c.phone", "c.email", "q.course_id",
                   "co.course_name", "q.topic", "q.message", "q.admin_status", "q.created_at")
    return out.orderBy("created_at", "id")


def pending_registrations(registrations: DataFrame, customers: DataFrame, courses: DataFrame,
                          classes: DataFrame) -> DataFrame:
    """Registrations still being handled, oldest first, with names."""
    r = registrations.filter(
        F.col("admin_status").isin("new", "contacted", "in_progress")).alias("r")
    c = customers.select("id", "full_name", "phone", "email").alias("c")
    co = fixed_dim(courses.select("id", "course_name")).alias("co")
    cl = classes.select("id", "class_name").alias("cl")
    j = (r.join(c, F.col("r.customer_id") == F.col("c.id"), "left")
         .join(co, F.col("r.course_id") == F.col("co.id"), "left")
         .join(cl, F.col("r.course_class_id") == F.col("cl.id"), "left"))
    out = j.select("r.id", "r.customer_id", "c.full_name", "c.phone", "c.email", "r.course_id",
                   "co.course_name", "r.course_class_id", "cl.class_name",
                   "r.registration_type", "r.note", "r.admin_status", "r.created_at")
    return out.orderBy("created_at", "id")


def active_courses(courses: DataFrame) -> DataFrame:
    """Public catalogue: active courses by code (binary order), then id."""
    return (courses.filter(F.col("is_active"))
            .select("id", "course_code", "course_name", "slug", "description")
            .orderBy("course_code", "id"))


def list_classes(classes: DataFrame, course_id: int | None = None) -> DataFrame:
    """Classes of every status, optionally of one course, earliest start first."""
    k = classes
    if course_id:
        k = k.filter(F.col("course_id") == F.lit(int(course_id)))
    return (k.select("id", "course_id", "class_name", "start_date", "end_date", "schedule_note",
                     "capacity", "status")
            .orderBy(F.asc_nulls_first("start_date"), F.asc("id")))


def recent_customers(customers: DataFrame, limit: int | None = 1000) -> DataFrame:
    """Newest customers for the admin customer list."""
    out = customers.select("id", "full_name", "phone", "email", "source", "created_at",
                           "updated_at")
    return top(out, [F.desc("created_at"), F.desc("id")], limit)
