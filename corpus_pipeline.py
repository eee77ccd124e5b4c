"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. All stages except the last preserve their input columns, and empty
input yields empty output at every stage. The two filter stages treat rows with a null doc_id like any other row. The
three stages keyed on doc_id drop those rows, and collapse rows that share an id into a single document.

Run with ``python corpus_pipeline.py --data FOLDER --output FOLDER``, or use spark-submit with the same arguments.
"""

import argparse
import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import char_length, col, when

from playmart import filesystem
from playmart.llm.corpus import freeing_shuffles
from playmart.llm.decontamination import find_contamination
from playmart.llm.jaccard import drop_near_duplicates
from playmart.llm.line_dedup import drop_repeated_lines
from playmart.llm.packing import pack_sequences, build_piece_manifest
from playmart.llm.queries import SEQUENCE_END_ID
from playmart.llm.repetition import evaluate_repetition
from playmart.llm.tables import benchmark, documents
from playmart.session import build_session
from playmart.workspace import new_folder_path

# Benchmark lines shorter than this could match a document by chance.
MIN_ITEM_LINE_WORDS = 8


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or repetitive, including null and empty ones."""
    return evaluate_repetition(docs).filter("kept").select("row.*")


def strip_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines seen in earlier documents and recompute ``n_chars``. Rows with no such lines are unchanged."""
    text = col("text")
    updated_row = col("row").withField("text", text)
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", char_length(text).cast(docs.schema["n_chars"].dataType)
        )
    row = when(col("n_dropped") > 0, updated_row).otherwise(col("row"))
    return drop_repeated_lines(docs).select(row.alias("row")).select("row.*")


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each group of near duplicates. A text without words is a group of its own."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item from ``sf_dir``, or one of its lines. Null text never matches.

    Lines are matched too because line deduplication can leave a partial item in later documents: only the item's
    lines that also contain the document's own text remain.
    """
    flagged_docs = find_contamination(
        docs, benchmark(spark, sf_dir), line_words=MIN_ITEM_LINE_WORDS
    )
    return flagged_docs.filter("NOT contaminated").select("row.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return one row per piece, with its ids.

    Null text is encoded as just the end token id.
    """
    return build_piece_manifest(pack_sequences(docs, SEQUENCE_END_ID))


STAGES = [
    ("quality_rules", keep_quality),
    ("line_dedup", strip_repeated_lines),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run_pipeline(spark: SparkSession, sf_dir: str, output: str) -> dict[str, str]:
    """Write each stage's result as Parquet under ``output`` and return the output paths by stage name.

    Each attempt writes to a new directory, which is committed once the marker file ``<stage>.json`` points to it.
    A rerun with the same ``output`` skips committed stages, and raises ValueError if they were built from a
    different data directory.
    """
    source = filesystem.qualify_path(spark, sf_dir)
    docs = documents(spark, sf_dir)
    stage_paths = {}
    for name, stage in STAGES:
        marker_json = filesystem.read_marker(spark, f"{output}/{name}.json")
        if marker_json is None:
            stage_path = new_folder_path(spark, name, output)
            with freeing_shuffles(spark):
                stage(spark, docs, sf_dir).write.parquet(stage_path)
            marker_json = json.dumps(
                {"source": source, "folder": stage_path.removeprefix(f"{output}/")}
            )
            filesystem.write_note(spark, f"{output}/{name}.json", marker_json)
        marker = json.loads(marker_json)
        if marker["source"] != source:
            raise ValueError(
                f"{output} holds results for {marker['source']}, not for {source}."
            )
        stage_paths[name] = f"{output}/{marker['folder']}"
        docs = spark.read.parquet(stage_paths[name])
    return stage_paths


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet in the shared directory."""
    *_, packed_path = run_pipeline(
        spark, sf_dir, new_folder_path(spark, "pipeline")
    ).values()
    return spark.read.parquet(packed_path)


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Run or resume the pipeline, and print each stage's row count and output path."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate and pack a text corpus."
    )
    parser.add_argument(
        "--data",
        required=True,
        help="the folder with documents.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "--output",
        required=True,
        help="where the results go; give the same again to resume a run",
    )
    options = parser.parse_args(arguments)
    spark = spark or build_session()
    for name, stage_path in run_pipeline(spark, options.data, options.output).items():
        print(name, spark.read.parquet(stage_path).count(), stage_path, sep="\t")


if __name__ == "__main__":
    main()
