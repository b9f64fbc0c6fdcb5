import pytest
from enrolspark.plans import integrity as K


def test_unique_and_domains_find_planted(spark, root):
    got = K.check_unique(spark, root).collect()
    assert all(r.rows > 1 for r in got)
    dom = K.check_domains(spark, root)
    rules = {r.rule for r in dom.select("rule").distinct().collect()}
    assert "enum" in rules  # capitalised statuses are planted in registrations
