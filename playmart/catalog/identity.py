"""Entity resolution for artist and song ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    floor,
    length,
    lit,
    nullif,
    regexp_extract_all,
    regexp_replace,
    trim,
)

from playmart.functions import text
from playmart.operators.components import connected_components
from playmart.operators.edit_distance import edit_distance_join
from playmart.operators.joins import lookup
from playmart.workspace import materialize

# Keywords in a title tag that indicate a reissue of the same recording. Any other tag, such as
# "live" or "radio cut", indicates a different recording.
_REISSUE_PATTERN = r"\b(?:remaster(?:ed)?|re-?issued?|deluxe|anniversary|expanded|bonus track|(?:album|lp) version|explicit)\b"
_TAG_PATTERN = r"[(\[][^()\[\]]*[)\]]|\s-\s[^(\[]*"
_NUMBERING_PATTERN = r"\d+|\b[ivx]{1,4}\s*$"
_LETTERS_PER_EDIT = 8
_MAX_EDITS = 2


def group_artist_ids(records: DataFrame) -> DataFrame:
    """Group artist ids that are transitively linked by shared names, ignoring case and surrounding whitespace."""
    names = (
        records.select(text.cleaned("artist_name").alias("name"), "artist_id")
        .distinct()
        .filter("name != ''")
    )
    # Linking each id to the minimum id for its name yields the same components as linking every pair.
    min_ids = names.groupBy("name").agg(F.min("artist_id").alias("least_id"))
    edges = lookup(names, min_ids, ["name"]).select("artist_id", "least_id")
    components = connected_components(records.select("artist_id").distinct(), edges)
    return components.toDF("artist_id", "group_id", "group_size")


def resolve_recordings(records: DataFrame, tolerance_seconds: float = 3.0) -> DataFrame:
    """Return (song_id, recording_id, recording_size), identifying each recording by its minimum song id.

    Matching is transitive. Two songs match if some pair of their records meets all of these conditions:

    * They have the same artist_id, or the same lead artist after removing guest credits and normalizing spelling.
    * Their titles have the same numbers and tags such as "(Live)"; reissue tags and guest credits are ignored.
    * The remaining title text differs by at most one edit per eight letters, up to two edits in total.
    * Their durations differ by at most ``tolerance_seconds``.
    """
    band_keys = ["performer", "version", "stem", "band"]
    variants = _extract_song_variants(records).withColumn(
        "band", floor(col("duration") / tolerance_seconds)
    )
    variants = materialize(variants, "variants")
    # Songs with the same performer, title and duration band all match, so the minimum id can represent the group.
    bands = variants.groupBy(*band_keys).agg(
        F.min("song_id").alias("head"),
        F.min("duration").alias("shortest"),
        F.max("duration").alias("longest"),
    )
    bands = materialize(bands, "bands")
    edges = (
        lookup(variants, bands, band_keys)
        .select("song_id", "head")
        .union(_link_similar_bands(bands, tolerance_seconds))
    )
    components = connected_components(records.select("song_id").distinct(), edges)
    return components.toDF("song_id", "recording_id", "recording_size")


def _extract_song_variants(records: DataFrame) -> DataFrame:
    """Return the distinct normalized variants of each song as (song_id, version, stem, duration, performer)."""
    title = text.strip_guest_credits("title")
    parsed_df = records.withColumns(
        {
            "bare": regexp_replace(title, _TAG_PATTERN, ""),
            "tags": F.filter(
                regexp_extract_all(title, lit(_TAG_PATTERN), 0),
                lambda tag: ~tag.rlike(_REISSUE_PATTERN),
            ),
            "lead": text.lead_artist("artist_name"),
        }
    )
    numbering = regexp_extract_all("bare", lit(_NUMBERING_PATTERN), 0)
    normalized_df = parsed_df.select(
        "song_id",
        text.normalize_alphanumeric(concat_ws("", "tags", numbering)).alias("version"),
        # Fall back to the unnormalized title if it has no alphanumeric characters.
        coalesce(
            nullif(text.normalize_alphanumeric("bare"), lit("")), trim("bare")
        ).alias("stem"),
        "duration",
        expr("array_compact(array('id ' || artist_id, 'name ' || lead)) AS performers"),
    )
    return (
        normalized_df.withColumn("performer", explode("performers"))
        .drop("performers")
        .distinct()
    )


def _link_similar_bands(bands: DataFrame, tolerance_seconds: float) -> DataFrame:
    """Link representative songs with similar titles in the same duration band, or adjacent bands within tolerance."""
    block_keys = ["performer", "version"]
    stems = bands.select(*block_keys, "stem").distinct()
    long_stems = stems.filter(length("stem") >= _LETTERS_PER_EDIT)
    similar_stems = (
        edit_distance_join(
            long_stems.toDF(*block_keys, "probe"),
            long_stems.toDF(*block_keys, "target"),
            block_keys,
            _MAX_EDITS,
        )
        .filter(
            f"edits BETWEEN 1 AND least(length(probe), length(target)) div {_LETTERS_PER_EDIT}"
        )
        .selectExpr(*block_keys, "probe AS stem", "target AS other_stem")
        .union(stems.selectExpr("*", "stem"))
    )
    other_bands = bands.toDF(
        *block_keys,
        "other_stem",
        "other_band",
        "other_head",
        "other_shortest",
        "other_longest",
    )
    return (
        lookup(bands, similar_stems, [*block_keys, "stem"])
        .withColumn("other_band", expr("explode(array(band, try_add(band, 1)))"))
        .transform(lookup, other_bands, [*block_keys, "other_stem", "other_band"])
        .filter(col("other_shortest") - col("longest") <= tolerance_seconds)
        .select("head", "other_head")
    )
