"""Product pairs and recommendations against plain Python."""

from __future__ import annotations

import random
import re

import pytest

from retailstar import jobs


def test_customer_identities(spark):
    shared = [(k, "Same@x.org ", None) for k in range(100, 400)]  # made-up contacts
    rows = [(1, "a@x.org", "+1 (2)"), (2, "A@X.org", None), (3, None, "12"), (4, "b@x.org", "34"), (5, "", "-"), (6, None, ""), (7, "c@x.org", "3 4"), *shared]
    people = {r.customer_id: (r.person_id, r.person_ids) for r in
              jobs.analytics.customer_identities(spark.createDataFrame(rows, "id long, email string, phone string")).collect()}
    assert people == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 2), 7: (4, 2), 5: (5, 1), 6: (6, 1)} | {k: (100, 300) for k, _, _ in shared}
