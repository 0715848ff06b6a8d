"""Triangle closers against a plain walk through the payments in order."""

from __future__ import annotations

import random

from paygraph.operators import closers as cl


def plain_counts(payments):
    """Links, and the triangles that each completes: {(u, v): triangles}."""
    contacts, closed = {}, {}
    for _, _, a, b, _ in sorted(payments, key=lambda p: (p[0] is None, p[0] or 0, p[1])):
        u, v = min(a, b), max(a, b)
        if u != v and v not in contacts.get(u, ()):
            closed[u, v] = len(contacts.get(u, set()) & contacts.get(v, set()))
            contacts.setdefault(u, set()).add(v)
            contacts.setdefault(v, set()).add(u)
    return closed


def test_links_close_the_triangles_of_a_plain_walk(spark):
    rng = random.Random(3)
    # User 0 pays nearly everybody; ids repeat and some are missing.
    ends = [(0, i) for i in range(40)] + [(rng.randrange(40), rng.randrange(40)) for _ in range(250)]
    rng.shuffle(ends)
    payments = [(rng.choice([None, rng.randrange(150)]), line, a, b, None) for line, (a, b) in enumerate(ends)]
    strict = spark.createDataFrame(payments, "payment_id bigint, line_id bigint, from_id bigint, to_id bigint, message string")
    expected = plain_counts(payments)
    links = cl.first_payments(strict)
    assert {(r.u, r.v) for r in links.collect()} == set(expected)
    got = {(r.u, r.v): r.triangles for r in cl.closed_triangles(links, max_hot_groups=4).collect()}
    assert got == {pair: n for pair, n in expected.items() if n}


def test_no_payments_close_nothing(spark):
    nothing = spark.createDataFrame([], "payment_id bigint, line_id bigint, from_id bigint, to_id bigint, message string")
    assert cl.closed_triangles(cl.first_payments(nothing)).count() == 0
