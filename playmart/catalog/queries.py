"""Catalogue maintenance queries over the tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from playmart.catalog import coverage, geocoding, identity, places
from playmart.sources.tables import read_staged_events, read_staged_songs


def match_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the three rules for matching plays to songs by match rate and join fan-out.

    One row per rule: by title and artist name alone, with the exact duration, and with the rounded duration.
    """
    return coverage.compare_match_rules(
        read_staged_events(spark, data_dir), read_staged_songs(spark, data_dir)
    )


def unmatched_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List played songs that are missing from the catalogue, with the demand for each.

    One row per logged artist and title; reason indicates whether the artist is in the catalogue.
    """
    return coverage.find_missing_songs(
        read_staged_events(spark, data_dir), read_staged_songs(spark, data_dir)
    )


def fuzzy_catalog_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match unmatched plays to catalogue songs that differ only by case, whitespace or a minor typo.

    One row per logged artist and title for which that artist has a title within an edit distance of two.
    """
    return coverage.find_fuzzy_matches(
        read_staged_events(spark, data_dir), read_staged_songs(spark, data_dir)
    )


def artist_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group artist ids linked by shared names, as candidates for merging or disambiguation.

    One row per artist id. Links are transitive, and each group is identified by its minimum id.
    """
    return identity.group_artist_ids(read_staged_songs(spark, data_dir))


def catalog_same_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group song ids by recording, allowing for reissues, guest credits, typos and small duration differences.

    One row per song id. A recording is identified by its minimum id; live versions, covers and sequels are not merged.
    """
    return identity.resolve_recordings(read_staged_songs(spark, data_dir))


def artist_location_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize each artist's free-text locations into one town, region and country.

    One row per artist id, with the source location. Unknown or ambiguous values are null.
    """
    return places.resolve_artist_locations(read_staged_songs(spark, data_dir))


def artist_place_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute artists' missing towns from their coordinates, and missing coordinates from their towns.

    One row per artist id; inferred indicates which of the two, if any, was imputed from other artists' records.
    """
    return geocoding.impute_locations(read_staged_songs(spark, data_dir))
