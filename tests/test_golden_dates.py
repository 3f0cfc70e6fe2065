"""The date dimension of a known set of rental days, row for row.

The 41 days, with their month and ISO week, are those of a logged run of the
original batch job over the sample rental database; date keys follow the
days in date order. The rental rows here are made up: a few per day.
"""

from __future__ import annotations

import datetime as dt

from reelstar.plans.star import build_dim_date

# date_key, full_date, rental_month, rental_week
GOLDEN = """
1,2005-05-24,5,21
2,2005-05-25,5,21
3,2005-05-26,5,21
4,2005-05-27,5,21
5,2005-05-28,5,21
6,2005-05-29,5,21
7,2005-05-30,5,22
8,2005-05-31,5,22
9,2005-06-14,6,24
10,2005-06-15,6,24
11,2005-06-16,6,24
12,2005-06-17,6,24
13,2005-06-18,6,24
14,2005-06-19,6,24
15,2005-06-20,6,25
16,2005-06-21,6,25
17,2005-07-05,7,27
18,2005-07-06,7,27
19,2005-07-07,7,27
20,2005-07-08,7,27
21,2005-07-09,7,27
22,2005-07-10,7,27
23,2005-07-11,7,28
24,2005-07-12,7,28
25,2005-07-26,7,30
26,2005-07-27,7,30
27,2005-07-28,7,30
28,2005-07-29,7,30
29,2005-07-30,7,30
30,2005-07-31,7,30
31,2005-08-01,8,31
32,2005-08-02,8,31
33,2005-08-16,8,33
34,2005-08-17,8,33
35,2005-08-18,8,33
36,2005-08-19,8,33
37,2005-08-20,8,33
38,2005-08-21,8,33
39,2005-08-22,8,34
40,2005-08-23,8,34
41,2006-02-14,2,7
"""


def golden():
    out = []
    for line in GOLDEN.strip().splitlines():
        key, day, month, week = line.split(",")
        out.append((int(key), dt.date.fromisoformat(day), int(month), int(week)))
    return out


def test_golden_date_dimension(spark):
    rows = []
    rental_id = 0
    # Days in reverse and several rentals per day, at the start, middle and end of the day.
    for _, day, _, _ in reversed(golden()):
        for clock in (dt.time(0, 0), dt.time(13, 30), dt.time(23, 59, 59)):
            rental_id += 1
            ts = dt.datetime.combine(day, clock)
            rows.append((rental_id, ts, 1, 1, None, ts))
    rental = spark.createDataFrame(
        rows,
        "rental_id bigint, rental_date timestamp_ntz, inventory_id bigint, customer_id bigint, "
        "return_date timestamp_ntz, last_update timestamp_ntz",
    ).repartition(7)
    got = [tuple(r) for r in build_dim_date(rental).orderBy("date_key").collect()]
    assert got == golden()
