"""Customers under several ids against a comparison of every two names."""

from __future__ import annotations

import random
import re

from haulkpi.operators.customer_names import combined_customer_exposure, similar_names

CUSTOMERS = "customer_id string, customer_name string"
INVOICES = "invoice_id string, customer_id string, open_balance double"


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def plain_groups(customers):
    names = {key: re.sub(r"[\W_]+", " ", name.lower()).strip() for key, name in customers if key is not None and name is not None}
    group = {key: {key} for key, name in names.items() if name}
    for a in group:
        for b in group:
            longer = max(len(names[a]), len(names[b]))
            if a < b and group[a] is not group[b] and edits(names[a], names[b]) * 10 <= longer:
                group[a] |= group[b]
                for other in group[b]:
                    group[other] = group[a]
    return {tuple(sorted(g)) for g in group.values() if len(g) > 1}


def changed(pick, name, times):
    for _ in range(times):
        at, letter = pick.randrange(len(name) + 1), pick.choice("aeimnrst ")
        name = pick.choice([name[:at] + letter + name[at:], name[:at] + name[at + 1:], name[:at] + letter + name[at + 1:]])
    return name


def test_groups_equal_a_comparison_of_all_names(spark):
    # Made-up customer names, each with copies that differ in about as many characters as two alike names may.
    pick, names = random.Random(3), []
    words = ["Müller", "Summit", "Grading", "Pine", "Bau", "Asfaltos", "Homes", "Utilities", "Inc.", "& Sons", "LLC", "Co"]
    for _ in range(60):
        name = " ".join(pick.choices(words, k=pick.choice([1, 2, 3, 4, 8, 14])))
        names += [name] + [changed(pick, name, pick.randint(0, len(name) // 9 + 1)) for _ in range(3)]
    names += [None, None, "", "--", "..", "  PINE--Bau ", "pine bau", "A", "a", "B"]
    customers = [(f"C{k:03}", name) for k, name in enumerate(names)] + [(None, "Pine Bau")]
    owed = [(f"I{k}", f"C{k % 250:03}", pick.choice([None, -5.0, 0.0, 10.0, 2.5])) for k in range(900)] + [("I", None, 7.0), (None, "C000", 9.0)]
    got = combined_customer_exposure(spark.createDataFrame(customers, CUSTOMERS), spark.createDataFrame(owed, INVOICES)).collect()
    assert {tuple(r.customer_ids) for r in got} == plain_groups(customers) and len(got) > 20
    for r in got:
        assert r.group_id == min(r.customer_ids)
        assert r.open_ar == sum(amount for invoice, key, amount in owed if invoice and key in r.customer_ids and amount and amount > 0)


def test_no_customers(spark):
    assert combined_customer_exposure(spark.createDataFrame([], CUSTOMERS), spark.createDataFrame([], INVOICES)).count() == 0


def test_places_where_parts_are_looked_up_do_not_carry_the_names(spark):
    names = spark.createDataFrame([("a", "prairie grading and site works of the north"), ("b", "prairie grading and site work of the north")], "node string, name string")
    pairs = similar_names(names)
    assert pairs.collect() == [("b", "a")]
    plan = pairs._jdf.queryExecution().optimizedPlan().toString().splitlines()
    above = [plan[i - 1] for i, line in enumerate(plan) if "Generate explode" in line]
    assert len(above) == 2 and not any("name#" in line for line in above)
