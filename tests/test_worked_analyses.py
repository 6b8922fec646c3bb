"""Hand-worked results of the analyses over eight made-up detections with nulls and ties."""

from __future__ import annotations

import datetime as dt

import pytest

from pointcount.operators import conservation, environment, filters, geo, ranking, species, star, temporal

COLUMNS = ("row_id int, Admin_Unit_Code string, Habitat_Source string, Date date, Year int, Month int, Month_Name string, "
           "Season string, Start_Hour int, Observer string, Common_Name string, Scientific_Name string, AOU_Code string, "
           "PIF_Watchlist_Status boolean, Regional_Stewardship_Status boolean, At_Risk boolean, Flyover_Observed boolean, "
           "Temperature double, Humidity double, Sky_Clean string, Plot_Name string")
NAMES = {"Wren": ("Wren", "T. t.", "WREN"), "Owl": ("Owl", "O. o.", "OWLX"), "Jay": ("Jay", "J. j.", "JAYX"), None: (None,) * 3}
MAY, JUN, NONE = (5, "May", "Spring"), (6, "Jun", "Summer"), (None,) * 3
F, G = "Forest", "Grassland"
DETECTIONS = [
    (1, "ANTI", F, 2019, MAY, 6, "Ann", "Wren", True, False, True, True, 10.0, 50.0, "Clear", "P1"),
    (2, "ANTI", F, 2019, JUN, 6, "Ann", "Wren", True, None, True, False, 20.0, None, "Clear", "P1"),
    (3, "ANTI", G, 2020, JUN, 7, "Bob", "Owl", False, True, True, None, 15.0, 70.0, "Rain", "P2"),
    (4, "CATO", F, 2020, JUN, 7, "Bob", "Owl", True, True, True, False, None, 60.0, "Rain", "P3"),
    (5, "CATO", F, 2020, MAY, None, None, "Jay", False, False, False, False, 12.0, 40.0, "Other", "P3"),
    (6, "CATO", F, None, NONE, None, "Bob", "Jay", None, None, False, True, 14.0, None, "Clear", "P3"),
    (7, None, F, 2019, MAY, 6, "Ann", None, None, None, False, False, 11.0, 55.0, "Clear", None),
    (8, "CATO", None, 2019, JUN, 7, "Ann", "Jay", False, False, False, False, None, None, "Overcast", "P4"),
]


@pytest.fixture(scope="module")
def obs(spark):
    rows = [(key, unit, habitat, dt.date(year, month[0], 1) if year else None, year, *month, hour, who, *NAMES[name], *rest)
            for key, unit, habitat, year, month, hour, who, name, *rest in DETECTIONS]
    return spark.createDataFrame(rows, COLUMNS).coalesce(1)


@pytest.fixture(scope="module")
def parks(spark):
    return spark.createDataFrame(
        [("ANTI", "Antietam", None, "MD", 39.0, -77.0), ("CATO", "Catoctin Park", "Catoctin", None, 40.0, -78.0),
         ("PRWI", "Prince William", None, "VA", 38.0, -76.0)],
        "Admin_Unit_Code string, Admin_Unit_Name string, Park_Name string, State string, lat double, lon double")


def rows(df) -> set:
    return {tuple(r) for r in df.collect()}


def test_conservation(obs):
    assert rows(conservation.watchlist_share(obs)) == {("Watchlisted", 3, 50.0), ("Not Watchlisted", 3, 50.0)}
    assert rows(conservation.at_risk_species_by_unit(obs)) == {("ANTI", 2, 1), ("CATO", 1, 2)}
    assert rows(conservation.at_risk_species_by_observer(obs)) == {("Ann", 1, 1), ("Bob", 1, 2)}
    assert rows(conservation.at_risk_vs_safe(obs)) == {("ANTI", F, 2, 0, 1), ("ANTI", G, 1, 0, 1), ("CATO", F, 1, 2, 1)}
    assert rows(conservation.at_risk_long(obs)) == {
        ("ANTI", F, "At Risk", 2), ("ANTI", F, "Safe", 0), ("ANTI", G, "At Risk", 1), ("ANTI", G, "Safe", 0),
        ("CATO", F, "At Risk", 1), ("CATO", F, "Safe", 2)}
    assert rows(conservation.at_risk_registry(obs)) == {
        ("Wren", "T. t.", F, 2, 1, True, False), ("Owl", "O. o.", G, 1, 1, False, True), ("Owl", "O. o.", F, 1, 1, True, True)}
    assert rows(conservation.conservation_status_counts(obs)) == {
        ("PIF Watchlist", 1), ("Regional Priority", 1), ("Both Watchlists", 1), ("Not At-Risk", 1)}
    bias = {tuple(r)[:2]: tuple(r)[2:] for r in conservation.observer_species_bias(obs).collect()}
    assert set(bias) == {("Ann", "Wren"), ("Ann", "Jay"), ("Bob", "Owl"), ("Bob", "Jay")}
    assert bias["Ann", "Wren"] == pytest.approx((2, 2 / 3, 1 / 3, 2.0))


def test_filters(obs):
    def chosen(**choices):
        return {r["row_id"] for r in filters.filter_observations(obs, **choices).collect()}

    assert chosen() == {1, 2, 3, 4, 5}
    assert chosen(units=["CATO"]) == {4, 5} and chosen(units=["CATO"], at_risk_only=True) == {4}
    assert chosen(species=["Jay", "Wren"], years=[2020]) == {5} and chosen(habitats=[]) == set()
    assert rows(filters.search_text(obs, "Sky_Clean", "%RAIN%", 1)) == {(3, "Rain")}
    assert rows(filters.filter_domains(obs)) == {
        ("unit", "ANTI", 1), ("unit", "CATO", 2), ("habitat", F, 1), ("habitat", G, 2), ("year", "2019", 1),
        ("year", "2020", 2), ("species", "Jay", 1), ("species", "Owl", 2), ("species", "Wren", 3)}
    assert rows(filters.run_sql(obs, "SELECT count(*) FROM bird_data WHERE Sky_Clean = 'Clear'")) == {(4,)}


def test_times_of_year_and_day(obs):
    assert rows(temporal.monthly_counts(obs)) == {(5, "May", 3, False), (6, "Jun", 4, True)}
    assert rows(temporal.hourly_activity(obs)) == {(6, 3, True), (7, 3, False)}
    grid = {r["Year"]: r for r in temporal.year_month_pivot(obs).collect()}
    assert {y: (r["May"], r["Jun"], sum(r[1:])) for y, r in grid.items()} == {2019: (2, 2, 4), 2020: (1, 2, 3)}
    assert rows(temporal.season_by_habitat(obs)) == {("Spring", F, 3, 1), ("Summer", F, 2, 2), ("Summer", G, 1, 2)}
    assert rows(temporal.yearly_trend(obs)) == {(2019, F, 2, 1), (2020, F, 2, 2), (2020, G, 1, 1)}


def test_parks_by_richness(obs):
    assert rows(temporal.unit_richness(obs)) == {("CATO", F, 2, 1), ("ANTI", F, 1, 2), ("ANTI", G, 1, 3)}
    assert rows(temporal.unit_summary(obs)) == {
        ("ANTI", F, 2, 1, 1, 15.0, 50.0), ("ANTI", G, 1, 1, 1, 15.0, 70.0), ("CATO", F, 3, 2, 1, 13.0, 50.0)}
    assert rows(temporal.richness_rollup(obs)) == {
        ("unit", F, "ANTI", 1), ("unit", G, "ANTI", 1), ("unit", F, "CATO", 2), ("habitat", F, None, 3),
        ("habitat", G, None, 1), ("all", None, None, 4)}


def test_weather(obs):
    assert rows(environment.sky_impact(obs)) == {("Clear", 3, 2), ("Rain", 2, 1), ("Other", 1, 1), ("Overcast", 1, 1)}
    assert rows(environment.flyover_rate(obs)) == {("ANTI", F, 2, 1, 50.0), ("ANTI", G, 1, 0, 0.0), ("CATO", F, 3, 1, 33.3)}
    assert rows(environment.unit_temperature_richness(obs)) == {("ANTI", 15.0, 2, 3), ("CATO", 13.0, 2, 4)}
    assert rows(environment.density_grid(obs, bins=2)) == {(F, 1, 1, 2), (F, 1, 2, 1), (G, 2, 2, 1)}


def test_map(obs, parks):
    assert rows(geo.attach_geo(obs.select("Admin_Unit_Code").distinct(), parks)) == {
        ("ANTI", 39.0, -77.0, "Antietam", "MD"), ("CATO", 40.0, -78.0, "Catoctin", "")}
    card = geo.park_scorecard(obs, parks)
    assert rows(card) == {("ANTI", 3, 2, 3, 100.0, 15.0, 60.0, "Wren", "ANTI", "MD", 39.0, -77.0),
                          ("CATO", 4, 2, 1, 25.0, 13.0, 50.0, "Jay", "Catoctin", None, 40.0, -78.0)}
    assert {r["Size"] for r in geo.scale_to_max(card).collect()} == {69.0, 55.25}
    assert rows(geo.species_range(obs, parks)) == {("ANTI", 0, None, False, 39.0, -77.0), ("CATO", 3, F, True, 40.0, -78.0)}
    assert rows(geo.species_range(obs, parks, "Owl", G)) == {("ANTI", 1, G, True, 39.0, -77.0), ("CATO", 0, None, False, 40.0, -78.0)}
    assert {(r[0], r[1]): tuple(r)[2:] for r in geo.habitat_footprint(obs, parks).collect()} == {
        ("ANTI", F): pytest.approx((2, 1, 2, 39.018, -77.0)), ("ANTI", G): pytest.approx((1, 1, 1, 38.982, -77.0)),
        ("CATO", F): pytest.approx((3, 2, 1, 40.018, -78.0))}
    assert rows(geo.geo_centroid(obs, parks)) == {(39.5, -77.5)}


def test_rankings(obs, spark):
    assert rows(species.top_species(obs, 2)) == {(1, "Jay", 3), (2, "Owl", 2)}
    assert rows(species.top_at_risk_codes(obs, 1)) == {(1, "OWLX", 2)}
    assert rows(species.top_plots(obs, 2)) == {(1, "P3", 2), (2, "P1", 1)}
    assert rows(species.top_species_flagged(obs, 2)) == {(1, "Jay", 3, False), (2, "Owl", 2, True)}
    counts = spark.createDataFrame([("x", "b", 3), ("x", "a", 3), ("x", None, 9), ("y", "c", 1)], "g string, k string, n int")
    assert rows(ranking.arg_max(counts, "k", "n")) == {("a",)}
    assert rows(ranking.arg_max(counts, "k", "n", ["g"])) == {("x", "a"), ("y", "c")}


def test_diversity_view(obs):
    assert rows(star.vw_diversity_by_unit(obs)) == {
        ("ANTI", F, 2019, 2, 1, 2, 1, 15.0, 50.0), ("ANTI", G, 2020, 1, 1, 1, 1, 15.0, 70.0),
        ("CATO", F, 2020, 2, 2, 1, 1, 12.0, 50.0), ("CATO", F, None, 1, 1, 0, 0, 14.0, None),
        (None, F, 2019, 1, 0, 0, 0, 11.0, 55.0), ("CATO", None, 2019, 1, 1, 0, 0, None, None)}


def test_hexagons_and_habitat_preference(obs, spark):
    points = spark.createDataFrame([(0.0, 0.0), (4.0, 10.0), (1.0, 5.0), (1.0, 5.0), (2.0, None)], "Temperature double, Humidity double")
    assert rows(environment.hexbin(points, gridsize=2)) == {
        (1, 0, 0, 0.0, 0.0, 1), (1, 2, 1, 4.0, 10.0, 1), (2, 0, 0, 1.0, 5.0, 2)}
    assert environment.hexbin(points.where("Temperature = 2")).count() == 0
    assert rows(species.habitat_preference(obs, 1)) == {("Jay", F, 2, 1), ("Jay", G, 0, 1)}
