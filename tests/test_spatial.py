"""Tests for geospatial search, using low thresholds to force repeated splits of dense cells."""

import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.builders import listings
from tests.comparison import row_multiset, find_first_difference, run_sql
from tests.odd_tables import FIELD_TYPES
from tierlake.functions.geo import EARTH_RADIUS_KM
from tierlake.listings import located
from tierlake.operators import cells
from tierlake.operators.cells import SplitThresholds
from tierlake.operators.density import density_clusters
from tierlake.operators.neighbours import nearest_neighbours
from tierlake.operators.territories import place_hubs
from tierlake.plans.geo import sql
from tierlake.plans.geo.maps import competitors
from tierlake.sources.inputs import read_input

LOW_SKEW_THRESHOLDS = SplitThresholds(targets=12, pairs=0)


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write skewed input: antimeridian and polar clusters, colocated rows and a few outliers."""
    rng = random.Random(3)
    cluster = [
        (rng.gauss(-16.8, 0.008), rng.gauss(0, 0.008) % 360 - 180) for _ in range(250)
    ]
    polar_points = [
        (90 - rng.random() / 100, rng.uniform(-180, 180)) for _ in range(30)
    ]
    outliers = [(rng.uniform(-80, 80), rng.uniform(-180, 180)) for _ in range(10)]
    rows = [
        {
            "record_no": i,
            "id": rng.choice([None, "chain", f"own {i}", f"twin {i // 2}"]),
            "brewery_type": rng.choice([None, "micro", "brewpub"]),
            "latitude": str(latitude),
            "longitude": str(longitude),
        }
        for i, (latitude, longitude) in enumerate(
            cluster + cluster[:1] * 120 + polar_points + outliers
        )
    ]
    input_dir = tmp_path_factory.mktemp("crowded")
    schema = pa.schema({"record_no": pa.int64(), **FIELD_TYPES})
    pq.write_table(pa.Table.from_pylist(rows, schema), input_dir / "breweries.parquet")
    return str(input_dir)


@pytest.fixture
def points(spark, crowded_dir):
    return located(read_input(spark, crowded_dir, "breweries"))


def test_nearest_neighbours_are_exact_on_skewed_data(points, crowded_dir):
    actual = nearest_neighbours(
        points, "record_no", "id", 3, LOW_SKEW_THRESHOLDS
    ).toArrow()
    assert (
        find_first_difference(actual, run_sql(crowded_dir, sql.NEAREST_NEIGHBOURS))
        is None
    )


def test_competitor_counts_are_exact_on_skewed_data(points, crowded_dir):
    actual = competitors(points, 1.0, LOW_SKEW_THRESHOLDS).toArrow()
    assert (
        find_first_difference(actual, run_sql(crowded_dir, sql.NEARBY_COMPETITORS))
        is None
    )


def test_distant_duplicate_ids_do_not_inflate_cell_probe_count(spark, monkeypatch):
    materialised = []
    original_materialise = cells.materialise_measured

    def materialise_spy(*args, **metrics):
        materialised.append(original_materialise(*args, **metrics))
        return materialised[-1]

    monkeypatch.setattr(cells, "materialise_measured", materialise_spy)
    rows = [
        {"id": str(i), "latitude": f"{base_latitude}.{i:06}", "longitude": "10"}
        for i in range(300)
        for base_latitude in (45, -20)
    ]
    result_df = competitors(located(listings(spark, rows)), 1.0)
    assert row_multiset(result_df.select("competitors")) == {(299,): len(rows)}
    assert sum(probes_df.count() for probes_df, _ in materialised) <= 8 * len(rows)


def test_density_clusters_are_exact_on_skewed_data(points, crowded_dir):
    clusters_df = density_clusters(
        points, "record_no", 0.5, 4, SplitThresholds(targets=2, pairs=0)
    )
    districts = clusters_df.withColumnRenamed("cluster", "district_no").toArrow()
    assert find_first_difference(districts, run_sql(crowded_dir, sql.DISTRICTS)) is None


def to_unit_vectors(latitudes, longitudes):
    lat_rad = np.radians(latitudes)
    lon_rad = np.radians(longitudes)
    cos_lat = np.cos(lat_rad)
    return np.column_stack(
        [cos_lat * np.cos(lon_rad), cos_lat * np.sin(lon_rad), np.sin(lat_rad)]
    )


def reference_distance_km(vectors, target):
    chord = np.linalg.norm(vectors - target / np.linalg.norm(target), axis=-1)
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.minimum(chord / 2, 1))


def test_hubs_are_deterministic_centroids_and_points_use_nearest_hub(spark, data_dir):
    points_df = located(read_input(spark, data_dir, "breweries"))
    assignments_df = place_hubs(points_df, "record_no", 20)
    assert row_multiset(assignments_df) == row_multiset(
        place_hubs(points_df.repartition(5), "record_no", 20)
    )

    assignments_pdf = assignments_df.join(points_df, "record_no").toPandas()
    point_vectors = to_unit_vectors(assignments_pdf.latitude, assignments_pdf.longitude)
    hubs_pdf = assignments_pdf.drop_duplicates(
        ["hub_no", "hub_latitude", "hub_longitude"]
    )
    hub_vectors = to_unit_vectors(hubs_pdf.hub_latitude, hubs_pdf.hub_longitude)
    assert sorted(hubs_pdf.hub_no) == list(range(1, 21))
    nearest_hub_km = np.min(
        [reference_distance_km(point_vectors, hub) for hub in hub_vectors], axis=0
    )
    assert np.allclose(assignments_pdf.distance_km, nearest_hub_km, rtol=0, atol=0.001)
    for hub_no, hub in zip(hubs_pdf.hub_no, hub_vectors):
        assert (
            reference_distance_km(
                hub, point_vectors[assignments_pdf.hub_no == hub_no].sum(axis=0)
            )
            <= 10
        )
    assert (nearest_hub_km**2).sum() <= (
        reference_distance_km(point_vectors, point_vectors.sum(axis=0)) ** 2
    ).sum() / 8


@pytest.mark.parametrize("positions", [0, 2])
def test_hub_count_is_capped_at_distinct_positions(spark, positions):
    rows = [{"latitude": "1", "longitude": f"2.000{i}"} for i in range(positions)] * 2
    assignments = place_hubs(located(listings(spark, rows)), "record_no", 20).collect()
    assert len(assignments) == len(rows)
    assert {row["hub_no"] for row in assignments} == set(range(1, positions + 1))
