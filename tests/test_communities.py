"""Survey table, fair richness, occupancy and similarity on small made-up surveys."""

from __future__ import annotations

import datetime as dt
import math
from itertools import combinations

import pytest

from pointcount.operators import communities

DAY = dt.date(2020, 6, 1)
OBS = ("Plot_Name string, Date date, Start_Time string, Admin_Unit_Code string, Habitat_Source string, Observer string, Visit int, "
       "Sky string, Sky_Clean string, Wind string, Wind_Category string, Disturbance string, Disturbance_Level string, "
       "Temperature double, Humidity double, Common_Name string, Scientific_Name string, At_Risk boolean")


def seen(name="Wren", plot="P1", start="06:00:00", date=DAY, unit="ANTI", habitat="Forest", who="Ann", visit=1, wind="calm", at=20.0, risk=False):
    return (plot, date, start, unit, habitat, who, visit, None, "Other", wind, "Calm" if wind == "calm" else "Strong", " ", "Unknown",
            at, None, name, name and name.strip().lower(), risk)


def test_surveys_with_conflicts(spark):
    rows = [seen(), seen(plot=" p1", who="ann ", wind="storm", at=21.0, visit=2), seen(name="Owl", who="Bob", wind="", risk=True, visit=None),
            seen(name=None, start="07:00:00", unit=None, at=None), seen(start=None), seen(date=None)]
    got = sorted(tuple(r) for r in communities.survey_table(spark.createDataFrame(rows, OBS)).collect())
    assert got == [
        ("P1", DAY, "06:00:00", "ANTI", "Forest", "ANN", 1, None, "Calm", None, 3, pytest.approx(61 / 3), None, 3, 2, 1),
        ("P1", DAY, "07:00:00", None, "Forest", "ANN", 1, None, "Calm", None, 0, None, None, 1, 0, 0)]


def test_rows_move_once_to_their_survey(spark):
    plan = communities.survey_table(spark.createDataFrame([seen()], OBS))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1


def test_richness_equals_the_mean_of_all_sets(spark):
    finds = {0: ["a", "b"], 1: ["a"], 2: ["a", "c"], 3: [None], 4: ["d", "a", "a"]}
    rows = [seen(name, start=f"0{i}:00:00", unit=" anti") for i, names in finds.items() for name in names] + [seen(unit="CATO"), seen(unit=" ")]
    got = {r[0]: tuple(r)[2:] for r in communities.richness_at_effort(spark.createDataFrame(rows, OBS), 3).collect()}
    sets = [len({x for i in chosen for x in finds[i] if x}) for chosen in combinations(finds, 3)]
    assert got == {"ANTI": (5, 4, pytest.approx(sum(sets) / len(sets)), pytest.approx(4 + 4 / 5 * 3 * 2 / 2)), "CATO": (1, 1, None, 1.0)}


def test_similarity(spark):
    rows = [seen("a"), seen("a"), seen("b"), seen("c", unit="anti", habitat="Grassland"), seen("a", unit="CATO"), seen("c", unit="CATO"), seen(" ")]
    got = sorted(tuple(r) for r in communities.community_similarity(spark.createDataFrame(rows, OBS)).collect())
    assert got == [("ANTI", "Forest", "ANTI", "Grassland", 2, 1, 0, 0.0), ("ANTI", "Forest", "CATO", "Forest", 2, 2, 1, 0.5),
                   ("ANTI", "Grassland", "CATO", "Forest", 1, 2, 1, 0.5)]
    assert communities.community_similarity(spark.createDataFrame(rows[:1], OBS)).collect() == []


def likelihood(psi: float, p: float, sites: list[tuple[int, int]]) -> float:
    """Of sites given as (surveys, surveys that found the species)."""
    chances = [psi * p ** d * (1 - p) ** (k - d) + (0 if d else 1 - psi) for k, d in sites]
    return sum(math.log(c) for c in chances) if min(chances) > 0 else -math.inf


@pytest.mark.parametrize("sites", [
    [(2, 2)] * 10 + [(2, 1)] * 20 + [(2, 0)] * 50, [(1, 1)] * 3 + [(1, 0)] * 9, [(3, 3)] * 4, [(3, 1), (2, 1), (1, 0), (4, 0), (1, 1)],
    [(9, 1)] * 5 + [(9, 0)] * 5, [(2, 2), (5, 0)]])
def test_no_other_estimate_is_likelier(sites):
    unseen: dict[int, int] = {k: 0 for k, _ in sites}
    for k, d in sites:
        unseen[k] += d == 0
    found, seen_sites = sum(d for _, d in sites), sum(d > 0 for _, d in sites)
    best = communities.most_likely(found, sum(k for k, d in sites if d) - found, seen_sites, unseen)
    grid = [i / 100 for i in range(101)]
    assert likelihood(*best, sites) >= max(likelihood(psi, p, sites) for psi in grid for p in grid) - 1e-6


def test_occupancy_of_the_worked_example(spark):
    rows = [seen(None if j or i >= 30 else " Wren ", plot=f"P{i}", start=f"0{j}:00:00") for i in range(80) for j in range(2)]
    rows += [seen("Wren", plot=f"P{i}", start="01:00:00") for i in range(10)]
    got = [tuple(r) for r in communities.species_occupancy(spark.createDataFrame(rows, OBS)).collect()]
    assert got == [("Forest", "Wren", 80, 30, pytest.approx(0.5, abs=1e-4), pytest.approx(0.5, abs=1e-4))]
