"""Address groups against comparing all pairs."""

from __future__ import annotations

import unicodedata
from collections import Counter

import regex

from tallyline import jobs
from tallyline.plans.addresses import address_groups

WRITTEN = [
    "Main St. 5, Springfield", "springfield,  MAIN st 5", "Main St. 5, Springfield (ring twice)", "Main St 6 Springfield",
    "main st ５ springfield", "Elm 5", "Elm 5 Oak", "5 Main St Springfield back door", "ring twice back door 5 main st springfield",
    "...", "!!", "Мира 7, кв. 12", "мира 7 кв 12 домофон", "Мира 12, кв. 7",
]


def all_pairs(addresses: set[str]) -> dict[str, str]:
    """Each address and the smallest one that a chain of matches leads to."""
    words = {a: regex.findall(r"[\p{L}\p{M}\p{Nd}]+", unicodedata.normalize("NFKC", a).lower()) for a in addresses}
    keys = {a: ([x for x in w if regex.search(r"\p{Nd}", x)], set(w)) for a, w in words.items()}
    leader = {a: a for a in addresses}

    def top(a: str) -> str:
        while leader[a] != a:
            a = leader[a]
        return a

    for a, (numbers, one) in keys.items():
        for b, (others, two) in keys.items():
            less, more = sorted((one, two), key=len)
            if one and two and numbers == others and (one == two or (len(less) >= 3 and less <= more)):
                first, last = sorted((top(a), top(b)))
                leader[last] = first
    return {a: top(a) for a in addresses}


def test_groups_equal_comparing_all_pairs(spark):
    frame = spark.createDataFrame([(a,) for a in WRITTEN], "address string")
    delivered = frame.union(frame.limit(3)).union(spark.createDataFrame([(None,)], "address string"))
    rows = address_groups(frame, delivered).collect()
    assert {r.address: r.group_address for r in rows} == all_pairs(set(WRITTEN))
    assert sum(r.deliveries for r in rows) == len(WRITTEN) + 3
    assert all(r.group_deliveries == sum(o.deliveries for o in rows if o.group_address == r.group_address) for r in rows)
    assert address_groups(frame.limit(0), delivered).count() == 0


def test_job_groups_the_feed_addresses(spark, small_dir):
    rows = jobs.delivery_address_groups(spark, small_dir).collect()
    assert {r.address: r.group_address for r in rows} == all_pairs({r.address for r in rows})
    assert max(Counter(r.group_address for r in rows).values()) > 1
