"""Compressed storage for a tokenized corpus, with random access to any document in a single small read.

Each document is a separate zstandard frame. Short documents compress poorly on their own, so all frames share a
dictionary trained on a sample of the corpus. A store is a directory containing:

- ``<dictionary>.dict``: the compression dictionary, named by its SHA-256;
- ``part-*.ids.zst``: the concatenated frames, in ascending doc_id order by file name and offset. A frame holds
  little-endian unsigned ids of ``id_bytes`` each. ``zstd -d -D <dictionary>.dict`` decompresses a whole file;
- ``index/``: Parquet with one row per document. It is written last, so a store with an index is complete.
"""

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from playmart import filesystem
from playmart.concurrency import get_target_parallelism
from playmart.llm.arrays import sizes_to_bounds, bytes_to_arrow
from playmart.llm.corpus import Corpus, sample_excerpt, lot, stored
from playmart.llm.files import Records, SharedFolder, read_ranges
from playmart.llm.text import slice_batches
from playmart.llm.tokenizing import ENCODE_BYTES, Encoding, replace_invalid_utf8
from playmart.operators.joins import materialize_lookup
from playmart.shipping import ship_package

INDEX_SCHEMA = (
    "doc_id bigint, start bigint, n_tokens bigint, file string, offset bigint, length bigint, "
    "dictionary string, id_bytes int"
)


def write_token_store(
    docs: DataFrame,
    path: str,
    end_id: int,
    tokenizer_path: str | None = None,
    *,
    dictionary_bytes: int = 110 * 2**10,
    sample_documents: int = 2000,
    sample_chars: int = 4096,
    level: int = 3,
    file_text_bytes: int = 2**28,
) -> DataFrame:
    """Tokenize every document, append ``end_id``, write a new store at ``path`` and return its index.

    In the index, ``start`` is the total token count of all documents with a smaller doc_id. The dictionary is trained
    on about ``sample_documents`` excerpts of at most ``sample_chars`` characters; it affects only the file sizes.

    Null or empty text is encoded as just ``end_id``, and empty input produces an empty index. Null and duplicate
    doc_ids are handled as in ``Corpus``, and other columns are ignored. An existing store raises ``FileExistsError``.
    """
    spark = docs.sparkSession
    if filesystem.exists(spark, f"{path}/index"):
        raise FileExistsError(f"There already is a token store at {path}.")
    corpus = Corpus(docs)
    folder = SharedFolder.create(spark, path)
    texts = replace_invalid_utf8(corpus.texts)
    encoding = Encoding.load(spark, tokenizer_path, end_id)
    sample = texts.filter(lot("doc_id") < sample_documents / max(corpus.count, 1))
    excerpts = sample.select(sample_excerpt(lit(sample_chars)).alias("text"))
    dictionary = _train_dictionary(excerpts, encoding, dictionary_bytes, level)
    digest = hashlib.sha256(dictionary).hexdigest()
    folder.write(f"{digest}.dict", dictionary)

    def encode_frames(batches: Iterator[pa.RecordBatch]) -> Records:
        compress = zstandard.ZstdCompressor(
            level, _load_dictionary(folder, digest), write_checksum=True
        ).compress
        token_offset = 0
        for batch in slice_batches(batches, ENCODE_BYTES):
            ids, bounds = encoding.encode(batch["text"])
            doc_ids = batch["doc_id"].to_numpy().copy()
            index_rows = pa.record_batch(
                [doc_ids, token_offset + bounds[:-1], np.diff(bounds)],
                ["doc_id", "start", "n_tokens"],
            )
            yield index_rows, [
                compress(doc_tokens) for doc_tokens in np.split(ids, bounds[1:-1])
            ]
            token_offset += bounds[-1]

    num_files = max(get_target_parallelism(spark), corpus.text_bytes // file_text_bytes)
    sorted_texts = texts.repartitionByRange(num_files, "doc_id").sortWithinPartitions(
        "doc_id"
    )
    entries = sorted_texts.mapInArrow(
        lambda batches: folder.write_part(".ids.zst", encode_frames(batches)),
        "doc_id bigint, start bigint, n_tokens bigint, file string, offset bigint, length bigint",
    )
    format_columns = {
        "dictionary": lit(digest),
        "id_bytes": lit(encoding.id_type.itemsize),
    }
    _assign_global_offsets(stored(entries, "frames")).withColumns(
        format_columns
    ).write.parquet(f"{path}/index")
    return read_token_index(spark, path)


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """Read a store's index. Filter it to select the documents that ``read_token_store`` reads."""
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{path}/index")


def read_token_store(
    spark: SparkSession, path: str, entries: DataFrame | None = None
) -> DataFrame:
    """Read (doc_id, start, n_tokens, ids) for the given index entries (default: all). ``ids`` is little-endian uint32.

    The read fails if a frame or the dictionary has been modified since it was written.
    """
    ship_package(spark)
    folder = SharedFolder.at(spark, path)

    def decode_frames(
        index_rows: pa.RecordBatch, frames: list[memoryview]
    ) -> pa.RecordBatch:
        decompress = zstandard.ZstdDecompressor(
            _load_dictionary(folder, index_rows["dictionary"][0].as_py())
        ).decompress
        payloads = [decompress(frame) for frame in frames]
        id_bytes = index_rows["id_bytes"][0].as_py()
        token_counts = np.fromiter(map(len, payloads), np.int64) // id_bytes
        ids = np.frombuffer(b"".join(payloads), f"<u{id_bytes}").astype("<u4")
        columns = [
            index_rows["doc_id"],
            index_rows["start"],
            token_counts,
            bytes_to_arrow(ids, 4 * sizes_to_bounds(token_counts)),
        ]
        return pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])

    entries = read_token_index(spark, path) if entries is None else entries
    return read_ranges(
        folder,
        entries,
        decode_frames,
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )


def _train_dictionary(
    excerpts: DataFrame, encoding: Encoding, dictionary_bytes: int, level: int
) -> bytes:
    def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, ENCODE_BYTES):
            ids, bounds = encoding.encode(batch["text"])
            yield pa.record_batch([bytes_to_arrow(ids, bounds * ids.itemsize)], ["ids"])

    samples = sorted(
        {
            bytes(row.ids)
            for row in excerpts.mapInArrow(serialize, "ids binary").collect()
        }
    )
    try:
        return zstandard.train_dictionary(
            dictionary_bytes, samples, k=256, d=6, level=level
        ).as_bytes()
    except zstandard.ZstdError:
        # Too little data to train on, so use the samples directly as a raw-content dictionary.
        return b"".join(samples)[:dictionary_bytes]


@lru_cache(maxsize=2)
def _load_dictionary(
    folder: SharedFolder, digest: str
) -> zstandard.ZstdCompressionDict:
    with folder.open(f"{digest}.dict") as source:
        content = source.read()
    if hashlib.sha256(content).hexdigest() != digest:
        raise ValueError(
            f"The dictionary in {folder.uri} is not the one that the ids were compressed with."
        )
    return zstandard.ZstdCompressionDict(content)


def _assign_global_offsets(entries: DataFrame) -> DataFrame:
    """Convert ``start`` from a per-file to a global token offset. The running sum covers only one row per file."""
    file_totals = entries.groupBy("file").agg(F.sum("n_tokens").alias("total"))
    base_offset = (F.sum("total").over(Window.orderBy("file")) - col("total")).alias(
        "before"
    )
    joined = entries.join(
        materialize_lookup(file_totals.select("file", base_offset)), "file"
    )
    return joined.withColumn("start", col("start") + col("before")).select(
        entries.columns
    )
