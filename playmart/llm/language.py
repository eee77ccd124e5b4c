"""Compression-based language identification: assign each text the language whose dictionary compresses it best.

Each language has a raw-content Zstandard dictionary made of excerpts from its documents. The full text is compressed
with each dictionary, both lowercased, and the smallest output determines the language. Classification needs no shuffle.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    make_valid_utf8,
    when,
)
from xxhash import xxh3_64_intdigest

from playmart.llm.corpus import sample_excerpt, lot, prepare_text_rows
from playmart.sources.tables import create_literal_df

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"
# Zstandard stores input uncompressed if it would save only a few bytes. Highly compressible padding keeps those small
# savings visible in the output size.
_PADDING = bytes(32)


def fit_dictionaries(
    labelled: DataFrame,
    sample_documents: int = 1000,
    dictionary_bytes: int = 2**18,
    max_languages: int = 256,
) -> dict[str, bytes]:
    """Build a compression dictionary per language from (doc_id, text, lang) rows, most frequent language first.

    Samples about ``sample_documents`` documents per language, and at least one. Each contributes an equal share of
    ``dictionary_bytes``, taken from anywhere in its text. Duplicates count once. ``max_languages`` limits how much is
    collected and broadcast; exceeding it raises ``ValueError``.

    Only labelled rows whose text contains a letter are used. If there are none, the result is empty.
    """
    is_valid = col("lang").isNotNull() & col("text").rlike(_LETTER_PATTERN)
    valid_docs = labelled.filter(is_valid).select(
        "lang", "text", lot("doc_id", "text").alias("lot")
    )
    lang_stats = (
        valid_docs.groupBy("lang").agg(count("*"), F.min("lot")).take(max_languages + 1)
    )
    if len(lang_stats) > max_languages:
        raise ValueError(f"There are more than {max_languages} languages.")
    # Double the per-document budget to compensate for documents too short to fill it.
    plan_rows = [
        (
            lang,
            max(sample_documents / n, min_fraction),
            2 * dictionary_bytes // min(n, sample_documents) + 1,
        )
        for lang, n, min_fraction in lang_stats
    ]
    sampling_plan = create_literal_df(
        labelled.sparkSession, plan_rows, "lang string, share double, chars int"
    )
    sample = valid_docs.join(broadcast(sampling_plan), "lang").filter("lot <= share")
    excerpts = defaultdict(list)
    for lang, excerpt in (
        sample.select("lang", make_valid_utf8(sample_excerpt(col("chars"))))
        .distinct()
        .collect()
    ):
        excerpts[lang].append(excerpt)
    languages = [
        row[0] for row in sorted(lang_stats, key=lambda row: (-row[1], row[0]))
    ]
    shuffled = {
        lang: sorted(
            _to_lowercase_bytes(pa.array(excerpts[lang])), key=xxh3_64_intdigest
        )
        for lang in languages
    }
    return {
        lang: b"\n".join(parts)[:dictionary_bytes] for lang, parts in shuffled.items()
    }


def identify_languages(
    docs: DataFrame,
    dictionaries: Mapping[str, bytes],
    min_margin: float = 0.02,
    level: int = 5,
) -> DataFrame:
    """Classify each row by its text alone and return (doc_id, closest, margin, lang, row).

    ``closest`` is the language that compresses the text best, with ties going to the first listed. ``margin``, from 0
    to 1, is the fraction of bytes saved relative to the runner-up, or to no dictionary if there is only one language.
    ``lang`` is ``closest``, or ``und`` if the margin is below ``min_margin``.

    Texts that are null or have no letters get ``und`` with a margin of 0, as do all texts if ``dictionaries`` is empty.
    Rows are classified independently, even if their doc_id is null or duplicated.
    """
    languages = list(dictionaries) or [UNDETERMINED]
    contents = [dictionaries.get(language, b"") for language in languages] + [b""] * (
        len(languages) < 2
    )
    broadcast_contents = docs.sparkSession.sparkContext.broadcast(contents)

    @arrow_udf("closest string, margin double")
    def classify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressors = [
            _build_compressor(content, level) for content in broadcast_contents.value
        ]
        for batch in batches:
            texts = [text + _PADDING for text in _to_lowercase_bytes(batch)]
            sizes = np.array(
                [
                    [len(compressor.compress(text)) for text in texts]
                    for compressor in compressors
                ]
            )
            best = sizes[: len(languages)].argmin(axis=0)
            text_indices = np.arange(len(texts))
            best_sizes = sizes[best, text_indices]
            sizes[best, text_indices] = sizes.max() + 1
            margins = np.maximum(1 - best_sizes / sizes.min(axis=0), 0)
            yield pa.StructArray.from_arrays(
                [pa.array(languages).take(best), margins], ["closest", "margin"]
            )

    has_letter = col("text").rlike(_LETTER_PATTERN)
    closest = when(has_letter, col("verdict.closest")).otherwise(UNDETERMINED)
    margin = when(has_letter, col("verdict.margin")).otherwise(0.0)
    lang = when(margin >= min_margin, closest).otherwise(UNDETERMINED)
    classified = prepare_text_rows(docs).withColumn(
        "verdict", classify(make_valid_utf8("text"))
    )
    return classified.select(
        "doc_id",
        closest.alias("closest"),
        margin.alias("margin"),
        lang.alias("lang"),
        "row",
    )


def _to_lowercase_bytes(texts: pa.Array) -> list[bytes]:
    return pc.utf8_lower(texts).cast(pa.large_binary()).to_pylist()


def _build_compressor(content: bytes, level: int) -> zstandard.ZstdCompressor:
    """Build a compressor with minimal frame headers, since header overhead would dilute the margins of short texts."""
    params = zstandard.ZstdCompressionParameters.from_level(
        level,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
        min_match=4,
    )
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)
