"""Running diversity totals: bitmaps merged over batches equal counts over all rows."""

from __future__ import annotations

import random

from pointcount.session import shared_work_dir
from pointcount.streaming.totals import count_batch, diversity_totals


def test_batches_in_any_number_and_replayed(spark):
    rng = random.Random(1)
    rows = [(rng.choice(["ANTI", "anti", "CATO"]), rng.choice(["Forest", "Grassland"]), rng.choice([2019, 2020]),
             rng.choice([None, *(f"species {i}" for i in range(40))])) for _ in range(300)]
    expected = {}
    for row in rows:
        for subset in range(8):
            key = tuple(v if subset >> i & 1 else None for i, v in enumerate(row[:3]))
            expected.setdefault(key, []).append(row[3])
    expected = {k: (len(v), len({*v} - {None})) for k, v in expected.items()}
    columns = "Admin_Unit_Code string, Habitat_Source string, Year int, Scientific_Name string"
    for cuts in ([0, 300], [0, 10, 10, 200, 300]):
        state = shared_work_dir(spark, "totals-test")
        for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
            for _ in range(2 if i == 1 else 1):
                count_batch(spark.createDataFrame(rows[a:b], columns), i, state)
        got = diversity_totals(spark, state).collect()
        assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == expected and len(got) == len(expected)
