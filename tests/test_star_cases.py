"""Hand-worked results of the star schema over seven made-up detections, two of which can't load."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from pointcount import schema
from pointcount.operators import align, environment, star, warehouse

MAY, JUN, EARLY = dt.date(2019, 5, 1), dt.date(2019, 6, 2), dt.date(2014, 6, 1)
WREN, OWL = {"Common_Name": "Wren", "Scientific_Name": "T. t.", "AOU_Code": "WREN"}, {
    "Common_Name": "Owl", "Scientific_Name": "O. o.", "AOU_Code": "OWLX"}
PLOT_1 = {"Admin_Unit_Code": "ANTI", "Plot_Name": " P1 ", "Location_Type": "Core", "Habitat_Source": "Forest"}
PLOT_2 = {"Admin_Unit_Code": "CATO", "Plot_Name": "P2", "Location_Type": "Edge", "Habitat_Source": "Grassland"}
CALM = {"Sky_Clean": "Clear", "Wind_Category": "Calm", "Disturbance_Level": "None"}
DETECTIONS = [
    {**PLOT_1, **WREN, **CALM, "Date": MAY, "Observer": "Ann", "Site_Name": "S1", "AcceptedTSN": 100, "PIF_Watchlist_Status": True,
     "At_Risk": True, "Flyover_Observed": True, "Temperature": 10.4, "Distance": "<= 50 Meters", "Season": "Spring"},
    # The same plot and species described otherwise: the first row counts.
    {**PLOT_1, **WREN, **CALM, "Common_Name": "Old wren", "Date": MAY, "Observer": " Bob ", "Site_Name": "S2", "Temperature": 9.5,
     "Distance": "<= 50 Meters", "Season": "Spring"},
    {**PLOT_2, **OWL, "Date": JUN, "Observer": "Ann", "Season": "Summer"},
    # A code without names has no species row.
    {**PLOT_2, "AOU_Code": "JAYX", "Date": JUN, "Observer": "Ann", "Temperature": -0.5, "Season": "Summer"},
    {**PLOT_2, **OWL, "Date": None, "Observer": "Ann"},
    # Neither the plot, which has no location type, nor the day has a row.
    {**PLOT_2, **WREN, "Plot_Name": "P3", "Location_Type": " ", "Habitat_Source": "Forest", "Date": EARLY, "Observer": "Ann",
     "Temperature": 20.0, "Season": "Summer"},
    {**PLOT_2, **OWL, "Date": JUN, "Observer": "  "},
]


@pytest.fixture(scope="module")
def loaded(spark):
    columns = ", ".join(f"{c} {schema.clean_type(c)}" for c in schema.CLEAN_COLUMNS)
    rows = []
    for i, detection in enumerate(DETECTIONS, 1):
        values = {"At_Risk": False, "Year": detection["Date"].year if detection["Date"] else 2019} | detection
        rows.append((i, *[values.get(c) for c in schema.CLEAN_COLUMNS]))
    clean = spark.createDataFrame(rows, f"row_id bigint, {columns}").coalesce(1)
    parks = spark.createDataFrame(
        [("ANTI", "Antietam", "East", None, "MD", 39.0, -77.0), ("CATO", "Catoctin Park", "East", "Catoctin", "MD", 40.0, -78.0)],
        "Admin_Unit_Code string, Admin_Unit_Name string, Region string, Park_Name string, State string, lat double, lon double")
    return warehouse.build_star(clean, parks, dt.datetime(2020, 1, 1))


def rows(df) -> set:
    return {tuple(r) for r in df.collect()}


def test_dimensions(loaded, spark):
    assert rows(loaded.dim_admin_unit) == {("ANTI", "Antietam", "East", "Antietam", "MD", 39.0, -77.0),
                                           ("CATO", "Catoctin Park", "East", "Catoctin", "MD", 40.0, -78.0)}
    assert rows(loaded.dim_species) == {("WREN", "Wren", "T. t.", 100, None, True, False), ("OWLX", "Owl", "O. o.", None, None, False, False)}
    assert rows(loaded.dim_plot) == {("P1", "S1", "ANTI", None, "Core"), ("P2", None, "CATO", None, "Edge")}
    assert rows(loaded.dim_observer) == {(1, "Ann"), (2, "Bob")}
    assert rows(warehouse.build_dim_date(spark, "2019-12-31", "2020-01-01")) == {
        (20191231, dt.date(2019, 12, 31), 2019, 12, "December", 4, "Winter", "Tuesday"),
        (20200101, dt.date(2020, 1, 1), 2020, 1, "January", 1, "Winter", "Wednesday")}


def test_facts_and_checks(loaded):
    assert rows(loaded.fact.select("Observation_ID", "row_id", "Plot_Name", "Date_Key", "Observer_ID", "AOU_Code", "Temperature", "At_Risk")) == {
        (1, 1, "P1", 20190501, 1, "WREN", Decimal("10.4"), True), (2, 2, "P1", 20190501, 2, "WREN", Decimal("9.5"), False),
        (3, 3, "P2", 20190602, 1, "OWLX", None, False), (4, 4, "P2", 20190602, 1, "JAYX", Decimal("-0.5"), False),
        (5, 6, "P3", 20140601, 1, "WREN", Decimal("20.0"), False)}
    assert rows(warehouse.table_row_counts(loaded)) == {
        ("stg", 7), ("dim_admin_unit", 2), ("dim_species", 2), ("dim_plot", 2), ("dim_observer", 2), ("fact_observations", 5)}
    assert rows(warehouse.orphan_counts(loaded.fact, loaded.dim_species, loaded.dim_plot, loaded.dim_date)) == {
        ("species", 1), ("plot", 1), ("date", 1)}
    repeated = loaded.fact.unionByName(loaded.fact.where("Observation_ID = 3"))
    broken = {r["Rule"]: r["Violations"] for r in warehouse.constraint_violations({"fact_observations": repeated}).collect()}
    assert {rule: n for rule, n in broken.items() if n} == {"primary_key": 2}


def test_views(loaded):
    fact, species, dates = loaded.fact, loaded.dim_species, loaded.dim_date
    assert rows(star.vw_temporal_heatmap(fact, dates)) == {
        (2019, 5, "May", "Spring", "ANTI", "Forest", 2, 1), (2019, 6, "June", "Summer", "CATO", "Grassland", 2, 2)}
    assert rows(star.vw_top_species(fact, species)) == {
        ("ANTI", "Forest", "Wren", "T. t.", "WREN", True, False, 2, 1), ("CATO", "Grassland", "Owl", "O. o.", "OWLX", False, False, 1, 1),
        ("CATO", "Forest", "Wren", "T. t.", "WREN", True, False, 1, 1)}
    assert rows(star.vw_environmental_impact(fact)) == {
        ("ANTI", "Forest", "Clear", "Calm", "None", 10, 2, 1), ("CATO", "Grassland", None, None, None, None, 1, 1),
        ("CATO", "Grassland", None, None, None, -1, 1, 1), ("CATO", "Forest", None, None, None, 20, 1, 1)}
    assert rows(star.top_diverse_units(star.vw_diversity_by_unit(fact), 1)) == {
        (1, "CATO", "Grassland", 2019, 2, 2, 0, Decimal("-0.5"))}


def test_star_analyses(loaded):
    fact, species, plots, dates = loaded.fact, loaded.dim_species, loaded.dim_plot, loaded.dim_date
    assert rows(star.richness_by_location_type(fact, species, plots)) == {("Core", 1), ("Edge", 1)}
    assert rows(star.richness_by_habitat(fact, species)) == {("Forest", 1), ("Grassland", 1)}
    assert rows(star.distance_by_season(fact).select("Distance", "Season", "observations")) == {
        ("<= 50 Meters", "Spring", 2), (None, "Summer", 3)}
    assert rows(star.flyover_pct(fact)) == {(20.0,)}
    assert rows(star.monthly_sightings(fact, dates, species)) == {(2019, 5, 2, 1), (2019, 6, 1, 1)}
    assert rows(star.star_detail(fact, dates, species, plots, loaded.dim_observer)) == {
        (1, MAY, "Wren", "T. t.", "Core", "Ann", "Forest"), (2, MAY, "Wren", "T. t.", "Core", "Bob", "Forest"),
        (3, JUN, "Owl", "O. o.", "Edge", "Ann", "Grassland")}


def test_sheets_are_aligned_and_stacked(spark):
    forest = spark.createDataFrame([(1, "P1", 7, "x")], "row_id int, Plot_Name string, NPSTaxonCode int, Extra string")
    grassland = spark.createDataFrame([(2, "9", " P2")], "row_id int, TaxonCode string, Plot_Name string")
    both = align.align_habitats({"Forest": forest, "Grassland": grassland})
    assert both.columns == ["row_id", *schema.ALIGNED_COLUMNS]
    assert rows(both.select("row_id", "Plot_Name", "TaxonCode", "Habitat_Source", "Site_Name")) == {
        (1, "P1", "7", "Forest", None), (2, " P2", "9", "Grassland", None)}


def test_temperatures_and_disturbance(spark):
    obs = spark.createDataFrame(
        [("Forest", t, level, name, name) for t, level, name in (
            (10.0, "None", "Wren"), (20.0, "None", "Wren"), (12.0, "Slight", None), (14.0, "None", "Owl"), (11.0, None, "Jay"))]
        + [("Grassland", 15.0, "Slight", "Owl", "Owl"), ("Grassland", None, "Slight", "Owl", "Owl")],
        "Habitat_Source string, Temperature double, Disturbance_Level string, Common_Name string, Scientific_Name string")
    assert rows(environment.describe_by_group(obs)) == {
        ("Forest", 5, 13.4, 4.0, 10.0, 11.0, 12.0, 14.0, 20.0), ("Grassland", 1, 15.0, None, 15.0, 15.0, 15.0, 15.0, 15.0)}
    assert rows(environment.disturbance_impact(obs, order=["None", "Slight"]).select(
        "Disturbance_Level", "Named_Observations", "Species", "Level_Order")) == {
        ("None", 3, 2, 1), ("Slight", 2, 1, 2), (None, 1, 1, None)}


def test_checks_take_no_weather_statistics(spark, small_dir, monkeypatch):
    from pointcount.operators import clean
    from pointcount.plans.star import constraint_violations

    def unwanted(*_, **__):
        raise AssertionError("no rule looks at temperature or humidity")
    monkeypatch.setattr(clean, "survey_statistics", unwanted)
    assert constraint_violations(spark, small_dir).count() > 0
