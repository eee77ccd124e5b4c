"""Impute artists' missing towns from their coordinates, and missing coordinates from their towns.

Many artists have only one of the two. Those with both supply each town's position, so no external geodata is needed.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    atan2,
    coalesce,
    degrees,
    explode,
    expr,
    hypot,
    isnotnull,
    isnull,
    percentile_approx,
    struct,
    when,
)

from playmart.catalog.places import resolve_artist_locations
from playmart.functions import geo
from playmart.operators.joins import lookup
from playmart.operators.proximity import nearest_within
from playmart.operators.ranking import first_row
from playmart.star.events import filter_not_null
from playmart.workspace import materialize


def get_artist_coordinates(records: DataFrame) -> DataFrame:
    """Return (artist_id, latitude, longitude) with each artist's smallest non-null, in-range coordinate pair."""
    coordinates = records.selectExpr(
        "artist_id", "artist_latitude AS latitude", "artist_longitude AS longitude"
    )
    valid_coordinates = coordinates.filter(
        "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180"
    )
    return first_row(valid_coordinates, ["artist_id"], ["latitude", "longitude"])


def impute_locations(records: DataFrame, radius_km: float = 50) -> DataFrame:
    """Return each artist's town, region, country, latitude and longitude, imputing missing values.

    A missing town is set to the nearest one within ``radius_km`` that is compatible with the artist's stated region
    and country. Missing coordinates are set to the centre of the artist's town. Values from the artist's own records
    are never overwritten. ``inferred`` indicates what was imputed: ``town``, ``position`` or null.
    """
    artists = resolve_artist_locations(records).join(
        get_artist_coordinates(records), "artist_id", "left"
    )
    artists = materialize(
        artists.withColumn("place", struct("town", "region", "country")), "artists"
    )
    centres = materialize(
        _compute_town_centres(filter_not_null(artists, "town", "latitude")), "centres"
    )
    nearest_towns = _find_nearest_towns(
        filter_not_null(artists.filter("town IS NULL"), "latitude"), centres, radius_km
    )
    inferred = when(isnotnull("found"), "town").when(
        isnull("latitude") & isnotnull("centre"), "position"
    )
    return (
        lookup(artists, centres, ["place"], "left")
        .join(nearest_towns, "artist_id", "left")
        .withColumns({"place": coalesce("found", "place"), "inferred": inferred})
        .withColumns(
            {
                name: coalesce(name, f"centre.{name}")
                for name in ("latitude", "longitude")
            }
        )
        .select("artist_id", "place.*", "latitude", "longitude", "inferred")
    )


def _compute_town_centres(geocoded_artists: DataFrame) -> DataFrame:
    """Return (place, centre) using Cartesian medians, which tolerate a few swapped coordinates and the antimeridian."""
    position = geo.cartesian_km("latitude", "longitude")
    medians = [percentile_approx(position[axis], 0.5).alias(axis) for axis in geo.AXES]
    latitude = degrees(atan2("z", hypot("x", "y")))
    longitude = degrees(atan2("y", "x"))
    centre = struct(latitude.alias("latitude"), longitude.alias("longitude"))
    return (
        geocoded_artists.groupBy("place")
        .agg(*medians)
        .select("place", centre.alias("centre"))
    )


def _find_nearest_towns(
    artists: DataFrame, centres: DataFrame, radius_km: float
) -> DataFrame:
    """Return (artist_id, found) with the nearest town whose region and country are compatible with the artist's.

    Two values are compatible if they are equal or either is null. This is encoded in the join key so that the search
    needs no extra predicate: a town is keyed by its region (``unknown`` if null) and by ``any``, while an artist
    probes their region and ``unknown``, or only ``any`` if their region is null. Countries work the same way.
    """

    def explode_join_keys(df: DataFrame, keys_template: str) -> DataFrame:
        for field in ("region", "country"):
            df = df.withColumn(
                f"by_{field}",
                explode(expr(keys_template.format(name=f"'=' || place.{field}"))),
            )
        return df.withColumn("kind", struct("by_region", "by_country"))

    join_keys = ["kind", "latitude", "longitude"]
    probes = explode_join_keys(
        artists, "IF({name} IS NULL, array('any'), array({name}, 'unknown'))"
    )
    targets = explode_join_keys(centres, "array(nvl({name}, 'unknown'), 'any')").select(
        "kind", "centre.*", "place"
    )
    candidates = lookup(
        probes, nearest_within(probes.select(*join_keys), targets, radius_km), join_keys
    )
    return first_row(candidates, ["artist_id"], ["km", "target"]).selectExpr(
        "artist_id", "target AS found"
    )
