"""Dirty-record handling of the strict and lenient parsers.

Every record here is made up for the test.
"""

from __future__ import annotations

import json

from payment_rows import lines_df

from paygraph.operators import payments as pm


def user(uid, **over):
    base = {"id": uid, "username": f"u{uid}", "name": f"Test {uid}", "firstname": "Test", "lastname": f"N{uid}",
            "picture": f"p{uid}", "is_business": False}
    base.update(over)
    return {k: v for k, v in base.items() if v is not ...}


def record(actor=None, target=None, **over):
    rec = {"payment_id": 1, "created_time": "2020-01-02T03:04:05Z", "message": "Pizza night",
           "actor": actor or user("7"), "transactions": [{"target": target or user("3")}]}
    rec.update(over)
    return json.dumps({k: v for k, v in rec.items() if v is not ...})


def judge(spark, values):
    out = pm.judge_payments(lines_df(spark, values)).orderBy("line_id").collect()
    return [r.reject_reason for r in out], out


def test_reject_reasons(spark):
    values = [
        record(),                                              # valid
        record(target=user("3", is_business=...)),             # target lacks is_business
        record(transactions=[]),                               # no first element
        record(transactions=[{"target": "3"}]),                # target is a string
        record(actor=user("abc")),                             # non-numeric id
        record()[:40],                                         # truncated
        record(message=None),                                  # null message is present
        record(message=...),                                   # message absent
        record(actor=user(7)),                                 # id as a JSON number
        record(actor=user("99999999999999999999")),            # overflows 64 bits
        record(actor=user("12\n")),                            # trailing newline is not digits
        "[1, 2]",                                              # JSON but not an object
        record(actor=user(None)),                              # id present but null
        record(created_time=...),                              # created_time absent
        record(actor=user("-5")),                              # signed id is fine
    ]
    reasons, rows = judge(spark, values)
    assert reasons == [
        None, "missing_field", "missing_field", "missing_field", "bad_id", "malformed_json", None,
        "missing_field", None, "bad_id", "bad_id", "malformed_json", "bad_id", "missing_field", None,
    ]
    assert rows[8].from_id == 7 and rows[14].from_id == -5
    assert rows[6].message is None


def test_second_target_and_business(spark):
    rec = json.loads(record())
    rec["transactions"].append({"target": user("9")})
    values = [json.dumps(rec), record(actor=user("7", is_business=True)), record(target=user("3", is_business=None))]
    parsed = pm.parse_payments(lines_df(spark, values)).orderBy("line_id").collect()
    assert [(r.from_id, r.to_id, r.is_business) for r in parsed] == [(7, 3, False), (7, 3, True), (7, 3, False)]
    strict = pm.drop_business_payments(lines_df(spark, values)).collect()
    assert len(strict) == 2


def test_created_time_forms(spark):
    values = [record(), record(created_time="2020-01-02 03:04:05"), record(created_time=None),
              record(created_time="2020-02-30T00:00:00Z")]
    parsed = pm.parse_payments(lines_df(spark, values)).orderBy("line_id").collect()
    assert str(parsed[0].created_time) == "2020-01-02 03:04:05"
    assert [r.created_time for r in parsed[1:]] == [None, None, None]


def test_fill_missing_names(spark):
    values = [record(actor=user("7", firstname="", lastname=None, username=" "))]
    strict = pm.strict_payments(lines_df(spark, values))
    row = pm.fill_missing_names(strict).collect()[0]
    assert (row.from_firstname, row.from_lastname, row.from_username, row.to_firstname) == ("N/A", "N/A", " ", "Test")


def test_lenient_pairs(spark):
    values = [
        record(),
        record(actor=user("7", is_business=True)),
        record(target=user("3", is_business=...)),
        record(transactions=[]),
        record(actor=user("abc")),
        record()[:30],
        record(message=None),
        record(target=user("7")),
        json.dumps({"actor": {"id": "5"}, "transactions": [{"target": {"id": 4}}]}),
    ]
    pairs = pm.undirected_pairs(lines_df(spark, values)).orderBy("line_id").collect()
    got = [(r.line_id, r.u, r.v) for r in pairs]
    assert got == [(1, 3, 7), (2, 3, 7), (3, 3, 7), (7, 3, 7), (8, 7, 7), (9, 4, 5)]
    assert pairs[3].message is None


def test_sender_messages_need_an_actor_object(spark):
    values = [record(), json.dumps({"actor": "x", "message": "m"}), json.dumps({"message": "m"}),
              json.dumps({"actor": {"name": "N"}, "message": None})]
    rows = pm.sender_messages(lines_df(spark, values)).orderBy("line_id").collect()
    assert [(r.line_id, r.name, r.username, r.message) for r in rows] == [
        (1, "Test 7", "u7", "Pizza night"), (4, "N", None, None)]


def test_text_around_an_object_and_repeated_keys(spark):
    one = record()
    values = [f"{one} xyz", f"{one}{one}", one + "}", f"{one}]", f"{one},{one}", f"[{one}]", "7", "", f"  {one}\n", one[:-1] + ', "message": "again"}']
    reasons, rows = judge(spark, values)
    assert reasons == [pm.MALFORMED] * 8 + [None, None]
    assert rows[-1].message == "again"
    assert [r.line_id for r in pm.undirected_pairs(lines_df(spark, values)).collect()] == [9, 10]
    assert pm.sender_messages(lines_df(spark, values)).count() == 2
    assert pm.string_messages(lines_df(spark, values), ["line_id"]).count() == 2


def test_ids_are_strings_or_json_integers(spark):
    values = [record(actor=user("7")).replace('"id": "7"', f'"id": {number}') for number in ("7", "-7", "7.0", "100.0", "1e2", "true")]
    assert judge(spark, values)[0] == [None, None] + [pm.BAD_ID] * 4
    assert sorted(r.u for r in pm.undirected_pairs(lines_df(spark, values)).collect()) == [-7, 3]
