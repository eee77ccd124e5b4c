"""Encode full texts as token ids using the ``tokenizers`` library."""

import os
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import make_valid_utf8
from tokenizers import Tokenizer, models, pre_tokenizers

from playmart.llm.arrays import sizes_to_bounds, bytes_to_arrow, flatten_lists, nested
from playmart.llm.text import TextBuffer

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Bytes of text encoded per batch, and the maximum number of words whose ids a worker process caches.
ENCODE_BYTES = 2**21
_KNOWN_WORDS = 2**19
_WORDS_PER_CALL = 512


@dataclass(frozen=True)
class Encoding:
    """A broadcast tokenizer definition, the end-of-document token id, and the narrowest dtype that fits all ids."""

    definition: Broadcast
    end_id: int
    id_type: np.dtype

    @classmethod
    def load(cls, spark: SparkSession, path: str | None, end_id: int) -> "Encoding":
        """Load a tokenizer from its JSON file. Defaults to the byte-level BPE in ``$TOKENIZER_DIR``."""
        definition = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        ).read_text("utf-8")
        max_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
        return cls(
            spark.sparkContext.broadcast(definition),
            end_id,
            np.dtype("<u2" if max_id < 2**16 else "<u4"),
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and the bounds of each text.

        No other special tokens are added, and special token strings in the input are encoded as ordinary text.
        """
        ids, bounds = encoder_for(self.definition.value).encode(texts)
        # Otherwise Arrow would retain its hash table memory for the lifetime of the worker process.
        pa.default_memory_pool().release_unused()
        return np.insert(
            ids.astype(self.id_type), bounds[1:], self.end_id
        ), bounds + np.arange(len(bounds))


def replace_invalid_utf8(texts: DataFrame) -> DataFrame:
    """Replace invalid UTF-8 bytes, which the tokenizer would reject, with U+FFFD."""
    return texts.withColumn("text", make_valid_utf8("text"))


class _Encoder:
    """Encoder that passes each text directly to the tokenizer."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encode = self.tokenizer.encode_batch_fast
        ids = [
            encode([text], add_special_tokens=False)[0].ids
            for text in texts.to_pylist()
        ]
        return np.fromiter(chain.from_iterable(ids), np.uint32), sizes_to_bounds(
            np.fromiter(map(len, ids), np.int64)
        )


class _WordEncoder(_Encoder):
    """Caching encoder that tokenizes each distinct word once, producing the same ids several times faster.

    Byte-level BPE never merges across the end of a word, so a text can be split there into pieces, each a word with
    its leading whitespace. Arrow then deduplicates the pieces and gathers their ids.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__(tokenizer)
        vocabulary = tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self.known = pa.array([], pa.string())
        self.known_ids = pa.array([], pa.list_(pa.uint32()))

    @staticmethod
    def suits(tokenizer: Tokenizer) -> bool:
        pre_tokenizer = tokenizer.pre_tokenizer
        model = tokenizer.model
        return (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and isinstance(model, models.BPE)
            and not (
                model.dropout
                or model.continuing_subword_prefix
                or model.end_of_word_suffix
            )
            and all(
                model.token_to_id(byte) is not None for byte in pre_tokenizer.alphabet()
            )
            and all(
                token.special for token in tokenizer.get_added_tokens_decoder().values()
            )
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        texts = TextBuffer(texts)
        is_boundary = np.zeros(len(texts.data) + 1, bool)
        is_boundary[1:-1] = _ends_word(texts.data)[:-1] & _is_blank(texts.data[1:])
        is_boundary[texts.bounds] = True
        piece_bounds = np.flatnonzero(is_boundary)
        pieces = bytes_to_arrow(
            texts.data, piece_bounds, pa.string()
        ).dictionary_encode()
        ids, token_counts = flatten_lists(
            self._ids_of(pieces.dictionary).take(pieces.indices)
        )
        return (
            ids,
            sizes_to_bounds(token_counts)[np.searchsorted(piece_bounds, texts.bounds)],
        )

    def _ids_of(self, pieces: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct pieces. If the cache exceeds its limit, evict all other entries."""
        cache_indices = np.full(len(pieces), -1)
        piece_indices = pc.index_in(self.known, pieces).fill_null(-1).to_numpy()
        cache_indices[piece_indices[piece_indices >= 0]] = np.flatnonzero(
            piece_indices >= 0
        )
        buffer = TextBuffer(pieces)
        is_complete = (
            _is_blank(buffer.data[buffer.bounds[:-1]])
            & _ends_word(buffer.data)[buffer.bounds[1:] - 1]
        )
        for mask, encode in (
            (is_complete, self._encode_together),
            (~is_complete, super().encode),
        ):
            cache_misses = np.flatnonzero(mask & (cache_indices < 0))
            cache_indices[cache_misses] = len(self.known) + np.arange(len(cache_misses))
            self.known_ids = pa.concat_arrays(
                [self.known_ids, nested(*encode(pieces.take(cache_misses)))]
            )
            self.known = pa.concat_arrays([self.known, pieces.take(cache_misses)])
        ids = self.known_ids.take(cache_indices)
        if len(self.known) > _KNOWN_WORDS:
            self.known, self.known_ids = pieces, ids
        return ids

    def _encode_together(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode many complete pieces as one text, then recover the piece bounds from each token's byte length."""
        pieces = TextBuffer(pieces)
        batch_bounds = np.append(pieces.bounds[:-1:_WORDS_PER_CALL], pieces.bounds[-1])
        ids, _ = super().encode(bytes_to_arrow(pieces.data, batch_bounds, pa.string()))
        return ids, np.searchsorted(
            sizes_to_bounds(self.token_bytes[ids]), pieces.bounds
        )


def _is_blank(data: np.ndarray) -> np.ndarray:
    return (data == ord(" ")) | (data == ord("\n"))


def _ends_word(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that end a known non-whitespace character: visible ASCII, or U+00C0 to U+07FF."""
    is_visible = (data > 0x20) & (data < 0x7F)
    is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    return is_visible


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> _Encoder:
    """Return the fastest exact encoder for a tokenizer's JSON. Each worker process caches it across tasks."""
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return (
        _WordEncoder(tokenizer)
        if _WordEncoder.suits(tokenizer)
        else _Encoder(tokenizer)
    )
