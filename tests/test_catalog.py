"""Tests for recording entity resolution and location standardization. Artists and unknown places are fictional."""

import pytest
from pyspark.sql.functions import expr

from playmart.catalog import geocoding, identity, places, queries
from playmart.sources.tables import create_literal_df, read_staged_songs
from tests.support import (
    assert_same_rows,
    record,
    records,
    collect_sorted_rows,
    run_sql,
)


def test_groups_recording_variants_and_separates_distinct_recordings(spark):
    title = "Walking by the River"
    variants = {
        "a original": {},
        "guest in credit": {"artist_id": "A2", "artist_name": "THE OWLS feat. Kite"},
        "guest in title": {"title": f"{title} (feat. Kite)"},
        "reissue": {"title": f"{title} - 2011 Remastered", "duration": 202.9},
        "typo": {"title": "Walking by the Rivr"},
    }
    distinct_recordings = {
        "cover": {"artist_id": "A3", "artist_name": "Kite"},
        "live": {"title": f"{title} (Live)"},
        "longer": {"duration": 260.0},
        "sequel": {"title": f"{title} 2"},
        "short title": {"title": "Rain"},
        "other short title": {"title": "Pain"},
    }
    songs = [
        record(**{"song_id": song_id, "title": title, **overrides})
        for song_id, overrides in (variants | distinct_recordings).items()
    ]
    actual = {
        song_id: tuple(group)
        for song_id, *group in collect_sorted_rows(
            identity.resolve_recordings(records(spark, *songs, *songs))
        )
    }
    assert actual == {
        song_id: ("a original", len(variants)) for song_id in variants
    } | {song_id: (song_id, 1) for song_id in distinct_recordings}


def test_standardizes_supported_location_formats(spark):
    usa = "United States"
    expected = {
        "Dayton, Ohio": ("Dayton", "Ohio", usa),
        " dayton ,  OH ": ("Dayton", "Ohio", usa),
        "DAYTON OH": ("Dayton", "Ohio", usa),
        "Dayton": ("Dayton", "Ohio", usa),
        "El Paso, TX [Downtown]": ("El Paso", "Texas", usa),
        "Texas - EP": ("El Paso", "Texas", usa),
        "Leeds, England, UK": ("Leeds", "England", "United Kingdom"),
        "Norway": (None, None, "Norway"),
        "Hilltown, Marovia": ("Hilltown", "Marovia", None),
        "Laketown (MAR)": ("Laketown", "Marovia", None),
        "Salem, OR": ("Salem", "Oregon", usa),
        "Salem, NH": ("Salem", "New Hampshire", usa),
        "Salem": ("Salem", None, None),
    }
    locations_df = create_literal_df(
        spark, zip([*expected, "", " ", None]), "artist_location string"
    )
    assert {
        raw_location: tuple(place)
        for raw_location, *place in collect_sorted_rows(
            places.standardize_locations(locations_df)
        )
    } == expected


def test_ambiguous_place_names_are_resolved_from_context_or_left_null(spark):
    usa, no_coords = "United States", (None, None)
    expected = {
        ("Perth, WA, Australia", *no_coords): (
            "Perth",
            "Western Australia",
            "Australia",
        ),
        ("Tacoma, WA, USA", *no_coords): ("Tacoma", "Washington", usa),
        ("Monza, MI, Italy", *no_coords): ("Monza", None, "Italy"),
        ("Berlin, DE", *no_coords): ("Berlin", None, None),
        ("Berlin, NH", *no_coords): ("Berlin", "New Hampshire", usa),
        ("Bonn, DE", 50.7, 7.1): ("Bonn", None, None),
        ("Dover, DE", *no_coords): ("Dover", "Delaware", usa),
        ("Dover, Delaware", *no_coords): ("Dover", "Delaware", usa),
        ("Salem, MA", 42.5, -70.9): ("Salem", "Massachusetts", usa),
        ("Tbilisi, Georgia", 41.7, 44.8): ("Tbilisi", None, "Georgia"),
        ("Batumi, Georgia", *no_coords): ("Batumi", None, None),
        ("Atlanta, Georgia", 33.7, -84.4): ("Atlanta", "Georgia", usa),
        ("Milano (MI)", *no_coords): ("Milano", None, None),
        ("Detroit (MI)", 42.3, -83.0): ("Detroit", "Michigan", usa),
        ("albany new york", *no_coords): ("Albany", "New York", usa),
    }
    locations_df = create_literal_df(
        spark,
        expected,
        "artist_location string, artist_latitude double, artist_longitude double",
    )
    actual = {
        raw_location: tuple(place)
        for raw_location, *place in collect_sorted_rows(
            places.standardize_locations(locations_df)
        )
    }
    assert actual == {input_row[0]: place for input_row, place in expected.items()}


def test_selects_most_complete_location_per_artist(spark):
    raw_locations = [None, "Ohio", "Ohio", "Dayton, OH"]
    catalog_df = records(
        spark,
        *(record(artist_location=raw_location) for raw_location in raw_locations),
        record(artist_id="A2"),
    )
    assert collect_sorted_rows(
        places.resolve_artist_locations(catalog_df), "artist_id", "town"
    ) == [("A1", "Dayton"), ("A2", None)]


def test_imputes_missing_towns_and_coordinates(spark):
    locations_by_artist = {
        "both": ("Hilltown, Marovia", 10.0, 179.9),
        "both again": ("Hilltown, Marovia", 10.0, 179.9),
        "wrong position": ("Hilltown, Marovia", -40.0, 3.0),
        "no position": ("Hilltown, Marovia", 95.0, None),
        "no town": (None, 10.0, -179.9),
        "other region": ("Ohio", 10.0, 179.9),
        "too far": (None, 10.5, 179.9),
    }
    columns = ("artist_location", "artist_latitude", "artist_longitude")
    catalog_df = records(
        spark,
        *(
            record(artist_id=artist_id, **dict(zip(columns, row)))
            for artist_id, row in locations_by_artist.items()
        ),
    )
    assert_same_rows(
        collect_sorted_rows(
            geocoding.impute_locations(catalog_df),
            "artist_id",
            "town",
            "longitude",
            "inferred",
        ),
        [
            ("both", "Hilltown", 179.9, None),
            ("both again", "Hilltown", 179.9, None),
            ("wrong position", "Hilltown", 3.0, None),
            ("no position", "Hilltown", 179.9, "position"),
            ("no town", "Hilltown", -179.9, "town"),
            ("other region", None, 179.9, None),
            ("too far", None, 179.9, None),
        ],
    )


def test_masked_towns_are_recovered_from_coordinates(spark, large_data):
    catalog_df = read_staged_songs(spark, large_data)
    masked_df = catalog_df.withColumn(
        "artist_location", expr("IF(crc32(artist_id) % 5 = 0, NULL, artist_location)")
    )
    expected_towns = dict(
        collect_sorted_rows(
            places.resolve_artist_locations(catalog_df), "artist_id", "town"
        )
    )
    imputed_towns = collect_sorted_rows(
        geocoding.impute_locations(masked_df).filter("inferred = 'town'"),
        "artist_id",
        "town",
    )
    is_correct = [
        town == expected_towns[artist_id]
        for artist_id, town in imputed_towns
        if expected_towns[artist_id]
    ]
    assert len(is_correct) >= 50 and sum(is_correct) >= 0.9 * len(is_correct)


@pytest.mark.parametrize("data", ["awkward_data", "empty_data"])
@pytest.mark.parametrize(
    "query, key",
    [
        (queries.catalog_same_recordings, "song_id"),
        (queries.artist_location_cleanup, "artist_id"),
        (queries.artist_place_completion, "artist_id"),
    ],
)
def test_query_returns_exactly_one_row_per_id(spark, request, data, query, key):
    data_dir = request.getfixturevalue(data)
    expected_ids = run_sql(f"SELECT DISTINCT {key} FROM staging_songs", data_dir)
    assert collect_sorted_rows(query(spark, data_dir), key) == collect_sorted_rows(
        expected_ids
    )
