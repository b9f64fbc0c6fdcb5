"""Forms and staff commands in one order, against a replay of one input at a time."""

import datetime as dt
import json

import pytest
from enrolspark.operators.replay import replay
from enrolspark.plans import replay as P
from enrolspark.plans.security import form_quota
from enrolspark.sources.tables import  read_table

CONTACTS = ("full_name", "phone", "email", "source")


def test_counts_name_the_customers(spark, odd):
    got = P.replay_back_office(spark, odd)
    assert got.filter("registrations + consultations > 0").count() > 0 and got.filter("registrations is null").isEmpty()
