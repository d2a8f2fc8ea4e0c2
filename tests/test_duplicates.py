"""Groups of records of one person against a union-find."""

import datetime as dt
import random
import re

from campusflow.operators.duplicates import duplicate_applicants
from campusflow.plans import intake
from campusflow.sources.store import RunOutputs
from campusflow.sources.tables import Tables

EMAIL = re.compile(r"[\w.-]+@[\w.-]+\.\w+")
PHONE = re.compile(r"\+?1?\d{9,15}")


def union_find(records):
    parent = {node: node for node, _, _ in records}

    def root(node):
        while parent[node] != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    holder = {}
    for node, email, phone in records:
        email, phone = (email or "").strip(), (phone or "").strip()
        keys = [("e", email.lower())] * bool(EMAIL.fullmatch(email)) + [("p", phone.removeprefix("+"))] * bool(PHONE.fullmatch(phone))
        for key in keys:
            one, other = sorted((root(holder.setdefault(key, node)), root(node)))
            parent[other] = one
    groups = {}
    for node in parent:
        groups.setdefault(root(node), []).append(node)
    names = ("student", "registration")
    return sorted((names[s], i, names[lead[0]], lead[1], len(nodes))
                  for lead, nodes in groups.items() if len(nodes) > 1 for s, i in nodes)


def test_table_equals_union_find(spark, root):
    t = Tables(spark, root)
    records = [((0, r.id), r.email, r.phone) for r in t.students.collect()]
    records += [((1, r.seq), r.email, r.phone) for r in t.registrations.dropDuplicates(["seq"]).collect()]
    got = sorted(map(tuple, intake.duplicate_applicants(spark, root).collect()))
    assert got == union_find(records) and len(got) > 100


def test_long_chain_and_odd_contacts(spark, tmp_path):
    """Made-up contacts: a chain of a thousand records, padding, capitals, other scripts, unusable values."""
    chain = [(i, f"p{i // 2}@x.org", f"+{10 ** 10 + (i + 1) // 2}") for i in range(1000)]
    random.Random(1).shuffle(chain)
    extra = [(2000, " Ää@x.org\n", None), (2001, "ÄÄ@X.ORG", "12"), (2002, "no email", "12"), (2003, None, None)]
    students = spark.createDataFrame([r for r in chain + extra if r[0] % 2], "id long, email string, phone string")
    signups = [r for r in chain + extra if not r[0] % 2]
    registrations = spark.createDataFrame(signups + signups[:20], "seq long, email string, phone string")
    out = RunOutputs(spark, "duplicates", str(tmp_path))
    got = sorted(map(tuple, duplicate_applicants(students, registrations, out).collect()))
    assert got == union_find([((1 - i % 2, i), e, p) for i, e, p in chain + extra])
    assert {r[3:] for r in got} == {(1, 1000), (2001, 2)}
    assert duplicate_applicants(students.limit(0), registrations.limit(0), out).collect() == []
