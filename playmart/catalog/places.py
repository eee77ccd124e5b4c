"""Parse free-text locations into one standardized town, region and country per artist.

Supported formats (case-insensitive): ``Town, Region``, ``Town, Region, Country``, ``Town (Region)``,
``Town, Region [District]``, ``town region``, ``Region - TN`` with an abbreviated town, and a standalone town, region
or country. A region can be a name or a code.

A gazetteer supplies the known regions and their countries. Other mappings are inferred from the catalogue itself:
region codes to names, standalone towns to regions, and abbreviations to towns.

Ambiguous names and codes are resolved by the stated country, then by the artists' coordinates, and then by the
town's region in other records. Values that remain ambiguous or unknown are left null.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_remove,
    array_union,
    asc_nulls_last,
    coalesce,
    col,
    collect_set,
    count_if,
    desc,
    exists,
    explode,
    expr,
    initcap,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    regexp_replace,
    size,
    split,
    struct,
    substring,
    trim,
    when,
)

from playmart.catalog.gazetteer import COUNTRY_BOXES, build_default_gazetteer
from playmart.operators.joins import lookup, union_all
from playmart.operators.ranking import first_row
from playmart.workspace import materialize

_PLACE_COLUMNS = ("town", "region", "country")
_MAX_CODE_LENGTH = 3
# Word counts to try, in order, when matching the region suffix of ``town region``.
_SUFFIX_LENGTHS = (3, 2, 1)


def resolve_artist_locations(
    records: DataFrame, gazetteer: DataFrame | None = None
) -> DataFrame:
    """Return (artist_id, artist_location, town, region, country) for each artist's most complete location.

    Ties are broken by frequency. ``gazetteer`` overrides ``build_default_gazetteer`` and must have the same schema.
    """
    places = standardize_locations(records, gazetteer)
    candidates = lookup(
        records.groupBy("artist_id", "artist_location").count(),
        places,
        ["artist_location"],
        "left",
    )
    order_by = [
        *map(isnull, _PLACE_COLUMNS),
        desc("count"),
        asc_nulls_last("artist_location"),
    ]
    return first_row(candidates, ["artist_id"], order_by).select(
        "artist_id", "artist_location", *_PLACE_COLUMNS
    )


def standardize_locations(
    locations: DataFrame, gazetteer: DataFrame | None = None
) -> DataFrame:
    """Return the town, region and country for each distinct non-blank ``artist_location``.

    ``artist_latitude`` and ``artist_longitude`` are used for disambiguation if present in ``locations``.
    """
    gazetteer = (
        build_default_gazetteer(locations.sparkSession)
        if gazetteer is None
        else gazetteer
    )
    parts = materialize(
        _split_locations(_infer_countries_from_coordinates(locations)), "location_parts"
    )
    regions = materialize(_extend_gazetteer(parts, gazetteer), "regions")
    return _standardize_towns(
        materialize(_classify_location_parts(parts, regions), "places")
    )


def _infer_countries_from_coordinates(locations: DataFrame) -> DataFrame:
    """Return each distinct location with ``seen_in``, the countries whose bounding box holds most of its coordinates.

    Bounding boxes come from ``COUNTRY_BOXES``. ``seen_in`` is null if the location has no valid coordinates.
    """
    if "artist_latitude" not in locations.columns:
        return locations.select(
            "artist_location", lit(None).cast("array<string>").alias("seen_in")
        ).distinct()
    latitude = col("artist_latitude")
    longitude = col("artist_longitude")

    def count_in_bbox(south: int, north: int, west: int, east: int) -> Column:
        return count_if(latitude.between(south, north) & longitude.between(west, east))

    valid_count = count_in_bbox(-90, 90, -180, 180)
    countries = [
        when(2 * count_in_bbox(*bbox) > valid_count, country)
        for country, bbox in COUNTRY_BOXES.items()
    ]
    inferred_countries = when(valid_count > 0, array_compact(array(countries)))
    return locations.groupBy("artist_location").agg(inferred_countries.alias("seen_in"))


def _split_locations(locations: DataFrame) -> DataFrame:
    """Split each location into ``first``, ``second`` and ``last`` parts, with two flags for the delimiter type."""
    cleaned_location = trim(
        regexp_replace("artist_location", r"(?:\[[^\]]*\]|[\s\h)])++", " ")
    )
    return (
        locations.withColumn("tidy", cleaned_location)
        .withColumn("parts", array_remove(split("tidy", r" ?[,(] ?| - "), ""))
        .filter("size(parts) > 0")
        .selectExpr(
            "artist_location",
            "seen_in",
            "get(parts, 0) AS first",
            "get(parts, 1) AS second",
            "IF(size(parts) > 2, element_at(parts, -1), NULL) AS last",
            "size(parts) = 2 AND contains(tidy, ' - ') AS dashed",
            "size(parts) = 2 AND contains(tidy, '(') AS bracketed",
        )
    )


def _best_spelling(column: str) -> Column:
    """Return a group's canonical spelling, preferring a mixed-case value and falling back to title case."""
    mixed_case = expr(
        f"min({column}) FILTER (WHERE {column} NOT IN (lower({column}), upper({column})))"
    )
    return coalesce(mixed_case, initcap(F.min(column)))


def _unique_value_or_null(column: Column | str) -> Column:
    """Return a group's only distinct non-null value, or null if there are several."""
    return when(F.min(column) == F.max(column), F.min(column))


def _explode_abbreviations(column: str) -> Column:
    """Explode a name into its lowercase abbreviations: its initials and its first two and three letters."""
    lowercase = lower(column)
    initials = regexp_replace(lowercase, r"(\S)\S*\s*", "$1")
    return explode(
        array_distinct(
            array(initials, substring(lowercase, 1, 2), substring(lowercase, 1, 3))
        )
    )


def _extend_gazetteer(parts: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Extend the gazetteer with unknown region names and codes that follow a town in the catalogue."""
    unmatched_df = (
        parts.filter("second IS NOT NULL AND NOT dashed")
        .selectExpr("lower(first) AS town", "lower(second) AS alias", "second")
        .transform(lookup, gazetteer.select("alias"), ["alias"], "left_anti")
    )
    names_df = unmatched_df.filter(length("alias") > _MAX_CODE_LENGTH)
    codes_df = unmatched_df.filter(length("alias") <= _MAX_CODE_LENGTH)
    name_aliases = names_df.groupBy("alias").agg(
        _best_spelling("second").alias("region")
    )

    # Map each code to the name it abbreviates, falling back to the name that most often appears with the same towns.
    abbreviations = name_aliases.select(
        _explode_abbreviations("region").alias("alias"), "region"
    )
    town_regions = (
        lookup(names_df, name_aliases, ["alias"])
        .groupBy("town")
        .agg(_unique_value_or_null("region").alias("voted"))
    )
    votes = (
        lookup(codes_df, town_regions.filter("voted IS NOT NULL"), ["town"])
        .groupBy("alias", "voted")
        .count()
    )
    code_aliases = (
        codes_df.select("alias")
        .distinct()
        .join(
            abbreviations.groupBy("alias").agg(
                _unique_value_or_null("region").alias("spelled")
            ),
            "alias",
            "left",
        )
        .join(
            first_row(votes.filter("count > 1"), ["alias"], [desc("count"), "voted"]),
            "alias",
            "left",
        )
        .selectExpr("alias", "coalesce(spelled, voted, upper(alias)) AS region")
    )
    return union_all([gazetteer, name_aliases, code_aliases])


def _classify_location_parts(parts: DataFrame, regions: DataFrame) -> DataFrame:
    """Identify the town and region among each location's parts.

    Returns (artist_location, town, short_town, region, country) and the remaining region candidates in ``meanings``.
    """
    suffixes = {
        f"ending{num_words}": expr(
            f"IF(second IS NULL, nullif(substring_index(first, ' ', -{num_words}), first), NULL)"
        )
        for num_words in _SUFFIX_LENGTHS
    }
    enriched_df = parts.withColumns(suffixes)
    candidates_by_alias = regions.groupBy("alias").agg(
        collect_set(struct("region", "country"))
    )
    for part in ("first", "second", "last", *suffixes):
        keyed_df = enriched_df.withColumn("alias", lower(part))
        enriched_df = lookup(
            keyed_df,
            candidates_by_alias.toDF("alias", f"{part}_areas"),
            ["alias"],
            "left",
        )
    is_code = f"length(second) <= {_MAX_CODE_LENGTH}"
    is_region_first = f"""CASE WHEN dashed THEN first_areas IS NOT NULL OR second_areas IS NULL AND {is_code}
                            ELSE second IS NULL AND first_areas IS NOT NULL END"""
    known_suffixes = (
        f"nvl2({name}_areas, struct({name} AS text, {name}_areas AS areas), NULL)"
        for name in suffixes
    )
    matched_suffix = coalesce(*map(expr, known_suffixes))
    return (
        enriched_df.withColumns(
            {"region_first": expr(is_region_first), "ending": matched_suffix}
        )
        # Interpret the last of three or more parts as a country where possible.
        .withColumn(
            "written", expr("coalesce(array_min(last_areas).country, initcap(last))")
        )
        .withColumn(
            "meanings",
            expr("IF(region_first, first_areas, coalesce(second_areas, ending.areas))"),
        )
        .withColumn(
            "meanings", _filter_region_candidates(expr(f"bracketed AND {is_code}"))
        )
        .withColumn("area", expr("IF(size(meanings) = 1, meanings[0], NULL)"))
        .selectExpr(
            "artist_location",
            f"""CASE WHEN region_first THEN IF({is_code}, NULL, second)
                     WHEN ending IS NOT NULL THEN left(first, length(first) - length(ending.text) - 1)
                     ELSE first END AS town""",
            f"IF(region_first AND {is_code}, lower(second), NULL) AS short_town",
            "IF(meanings IS NULL, initcap(IF(region_first, first, second)), area.region) AS region",
            "coalesce(written, area.country) AS country",
            "meanings",
        )
    )


def _filter_region_candidates(is_bracketed_code: Column) -> Column:
    """Filter the candidates in ``meanings`` by the ``written`` country, or else by ``seen_in`` if there are several.

    Many countries put region codes in brackets, so a bracketed code may also refer to a region outside the gazetteer.
    """
    wildcard = expr("array(struct(string(NULL) AS region, string(NULL) AS country))")
    has_country = exists("meanings", lambda candidate: candidate.country.isNotNull())
    candidates = when(
        is_bracketed_code & has_country, array_union("meanings", wildcard)
    ).otherwise(col("meanings"))

    def matches_coordinates(candidate: Column) -> Column:
        has_bbox = candidate.country.isin(list(COUNTRY_BOXES))
        return when(has_bbox, array_contains("seen_in", candidate.country)).otherwise(
            size("seen_in") == 0
        )

    def matches_country(candidate: Column) -> Column:
        return coalesce(
            candidate.country == col("written"), candidate.region.isNotNull()
        )

    return (
        when(isnotnull("written"), F.filter(candidates, matches_country))
        .when(
            isnotnull("seen_in") & (size(candidates) > 1),
            F.filter(candidates, matches_coordinates),
        )
        .otherwise(candidates)
    )


def _standardize_towns(places: DataFrame) -> DataFrame:
    """Standardize town spellings, expand abbreviations, and fill in a missing area if the town occurs in only one."""
    places = places.withColumn("town_key", lower("town"))
    area = expr("IF(coalesce(region, country) IS NULL, NULL, struct(region, country))")
    towns = places.groupBy("town_key").agg(
        _best_spelling("town").alias("spelling"),
        _unique_value_or_null(area).alias("home"),
    )
    standardized_df = lookup(places, towns, ["town_key"], "left")
    expansions = (
        standardized_df.select(
            "region", _explode_abbreviations("spelling").alias("short_town"), "spelling"
        )
        .groupBy("region", "short_town")
        .agg(_unique_value_or_null("spelling").alias("expanded"))
    )
    return (
        lookup(standardized_df, expansions, ["region", "short_town"], "left")
        .withColumn(
            "area",
            coalesce(
                area, expr("IF(nvl(array_contains(meanings, home), true), home, NULL)")
            ),
        )
        .selectExpr("artist_location", "coalesce(spelling, expanded) AS town", "area.*")
    )
