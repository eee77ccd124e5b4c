"""Run each corpus operator on a full table with production settings. Texts and token IDs are reported as digests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, sha2

from playmart.llm import language, packing, token_store, warc
from playmart.llm.decontamination import find_contamination
from playmart.llm.jaccard import find_near_duplicate_components
from playmart.llm.line_dedup import drop_repeated_lines
from playmart.llm.repetition import evaluate_repetition
from playmart.llm.substring_dedup import remove_repeats
from playmart.llm.suffix_dedup import remove_repeated_bytes
from playmart.llm.tables import benchmark, documents, pages
from playmart.workspace import new_folder_path

# End-of-document token IDs for the token store and for packed sequences.
STORE_END_ID = 2
SEQUENCE_END_ID = 1


def token_store_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store and read it back: (doc_id, start, n_tokens, ids_crc32)."""
    path = new_folder_path(spark, "token_store")
    token_store.write_token_store(documents(spark, data_dir), path, STORE_END_ID)
    loaded = token_store.read_token_store(spark, path)
    return loaded.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop repeated lines from each document: (doc_id, n_lines, n_dropped, kept_sha256)."""
    cleaned = drop_repeated_lines(documents(spark, data_dir))
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC and read them back: (page_id, payload_bytes, payload_digest, record_type, refers_to)."""
    path = new_folder_path(spark, "warc")
    warc.write_warc(pages(spark, data_dir), path)
    return warc.read_warc(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's class of near duplicates: (doc_id, n_shingles, component_id)."""
    return find_near_duplicate_components(documents(spark, data_dir))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that occur in an earlier document: (doc_id, n_words, n_removed, kept_sha256)."""
    cleaned = remove_repeats(documents(spark, data_dir))
    return cleaned.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def repetition_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's length and repetition metrics, and whether it passes the quality rules."""
    evaluated = evaluate_repetition(documents(spark, data_dir))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return evaluated.select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        "n_long_repeat_words",
        "longest_repeat"
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove byte spans that occur in an earlier document: (doc_id, n_bytes, n_removed, n_spans, kept_sha256)."""
    return remove_repeated_bytes(documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on an 80% split and predict every document's language: (doc_id, held_out, lang_pred, score, rejected).

    ``lang_pred`` is the closest language, even when the prediction is ``rejected`` for a low margin (``score``).
    A row with a null doc_id is classified but excluded from training, and its ``held_out`` is null.
    """
    docs = documents(spark, data_dir)
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    predictions = language.identify_languages(
        docs, language.fit_dictionaries(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        col("closest").alias("lang_pred"),
        col("margin").alias("score"),
        (col("lang") == language.UNDETERMINED).alias("rejected"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count benchmark matches and report the closest: (doc_id, contaminated, n_items, item_id, similarity)."""
    contamination = find_contamination(
        documents(spark, data_dir), benchmark(spark, data_dir)
    )
    return contamination.selectExpr(
        "doc_id",
        "contaminated",
        "bigint(size(matches)) AS n_items",
        "get(matches, 0).item_id AS item_id",
        "get(matches, 0).similarity AS similarity",
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences: (doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset)."""
    return packing.build_piece_manifest(
        packing.pack_sequences(documents(spark, data_dir), SEQUENCE_END_ID)
    ).drop("ids")
