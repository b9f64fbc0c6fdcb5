"""Declared schemas of the snapshot tables and the raw input logs.

Schemas are always declared, never inferred. Stored instants are UTC
``timestamp``; wall-clock values (``consultation_date``, ``paid_at``) are
``timestamp_ntz``. Ids are ``long`` because the unsigned ranges exceed ``int``.
"""

from __future__ import annotations

from pyspark.sql.types import (BooleanType, DateType, DecimalType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampNTZType,
                               TimestampType)

L, S, B, D = LongType(), StringType(), BooleanType(), DateType()
TS, NTZ, I = TimestampType(), TimestampNTZType(), IntegerType()
MONEY = DecimalType(10, 2)


def _st(*cols) -> StructType:
    return StructType([StructField(n, t, True) for n, t in cols])


COURSES = _st(("id", L), ("course_code", S), ("course_name", S), ("slug", S), ("description", S),
              ("price", MONEY), ("duration_days", L), ("theory_hours", L), ("practice_hours", L),
              ("is_active", B), ("created_at", TS), ("updated_at", TS))

STAFF_ACCOUNTS = _st(("id", L), ("username", S), ("password_hash", S), ("full_name", S),
                     ("phone", S), ("email", S), ("role", S), ("is_active", B),
                     ("last_login", TS), ("created_at", TS), ("updated_at", TS))

COURSE_CLASSES = _st(("id", L), ("course_id", L), ("class_code", S), ("class_name", S),
                     ("start_date", D), ("end_date", D), ("schedule_note", S), ("capacity", L),
                     ("enrolled", L), ("status", S), ("teacher_id", L), ("created_at", TS),
                     ("updated_at", TS))

CUSTOMERS = _st(("id", L), ("full_name", S), ("phone", S), ("email", S), ("date_of_birth", D),
                ("gender", S), ("address", S), ("source", S), ("status", S), ("notes", S),
                ("created_at", TS), ("updated_at", TS))

REGISTRATIONS = _st(("id", L), ("customer_id", L), ("course_id", L), ("course_class_id", L),
                    ("registration_type", S), ("note", S), ("admin_status", S), ("admin_note", S),
                    ("contacted_at", TS), ("contacted_by", L), ("created_at", TS),
                    ("updated_at", TS))

CONSULTATIONS = _st(("id", L), ("customer_id", L), ("course_id", L), ("topic", S), ("message", S),
                    ("consultant_id", L), ("consultation_date", NTZ), ("consultation_notes", S),
                    ("admin_status", S), ("admin_note", S), ("created_at", TS), ("updated_at", TS))

PAYMENTS = _st(("id", L), ("customer_id", L), ("registration_id", L), ("amount", MONEY),
               ("payment_method", S), ("payment_status", S), ("transaction_code", S),
               ("notes", S), ("paid_at", NTZ), ("created_at", TS), ("updated_at", TS))

FORM_POSTS = _st(("seq", L), ("ts", TS), ("ip", S), ("route", S), ("content_type", S), ("body", S))

REQUEST_LOG = _st(("seq", L), ("ts", TS), ("ip", S), ("method", S), ("path", S), ("origin", S),
                  ("status", I), ("token_id", S), ("user_agent", S))

LOGIN_ATTEMPTS = _st(("seq", L), ("ts", TS), ("ip", S), ("username", S), ("password_len", I),
                     ("password_ok", B))

ACCOUNT_EVENTS = _st(("seq", L), ("ts", TS), ("ip", S), ("kind", S), ("email", S), ("code", S),
                     ("send_ok", B), ("token_id", S), ("admin_id", L), ("purpose", S),
                     ("new_username", S), ("password_len", I), ("password_hash", S))

ADMIN_COMMANDS = _st(("seq", L), ("ts", TS), ("token_id", S), ("action", S), ("target_id", S),
                     ("body", S))

TABLES: dict[str, StructType] = {
    "courses": COURSES,
    "staff_accounts": STAFF_ACCOUNTS,
    "course_classes": COURSE_CLASSES,
    "customers": CUSTOMERS,
    "registrations": REGISTRATIONS,
    "consultations": CONSULTATIONS,
    "payments": PAYMENTS,
    "form_posts": FORM_POSTS,
    "request_log": REQUEST_LOG,
    "login_attempts": LOGIN_ATTEMPTS,
    "account_events": ACCOUNT_EVENTS,
    "admin_commands": ADMIN_COMMANDS,
}

# Snapshot tables (one row per id) versus raw logs (one row per arrival, copies share seq).
SNAPSHOT_TABLES = ("courses", "staff_accounts", "course_classes", "customers", "registrations",
                   "consultations", "payments")
LOG_TABLES = ("form_posts", "request_log", "login_attempts", "account_events", "admin_commands")

# Enumerated domains, in declared order.
REGISTRATION_STATUSES = ("new", "contacted", "in_progress", "enrolled", "completed", "rejected")
CONSULTATION_STATUSES = ("new", "contacted", "scheduled", "completed", "closed")
REGISTRATION_TYPES = ("register", "trial_class", "callback_request")
CUSTOMER_SOURCES = ("website", "facebook", "zalo", "referral", "other", "admin")
CUSTOMER_STATUSES = ("prospect", "enrolled", "completed", "dropped")
GENDERS = ("male", "female", "other")
CLASS_STATUSES = ("draft", "open", "ongoing", "closed", "completed")
STAFF_ROLES = ("admin", "manager", "teacher")
PAYMENT_METHODS = ("cash", "bank_transfer", "momo", "vietcombank", "other")
PAYMENT_STATUSES = ("pending", "completed", "cancelled", "refunded")
