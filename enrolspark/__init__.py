"""Spark-native analytics for a driving school's enrolment back office.

Validates and cleans sign-up forms in bulk, merges them into customer records,
produces registration reports, work queues and dashboard counts, applies staff
edits and erasures under integrity rules, and analyses request, login and
account logs for rate-limit breaches, lockouts, one-time codes and token use.
"""

__version__ = "0.1.0"
