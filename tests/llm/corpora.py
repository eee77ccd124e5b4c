"""Small synthetic test corpora and reference implementations of the corpus operators."""

import os
import random
import re
from collections import Counter, defaultdict
from itertools import combinations
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from playmart.sources.tables import create_literal_df

Texts = dict[int, str | None]

_SYLLABLES = "an er th on re in ka lo mi su vé ñu 語 ß".split()
_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "two words",
    "two \n words ",
    "ÉCLAIR au café   et  thé \u0085 x",
    "nul\x00byte 🎵🎵 it's <|endoftext|> we'll  go\n\n\n on 12345 ...",
    "a " * 400,
    "a " * 70,
    "=" * 3000,
    "=" * 49,
    "ab" * 200,
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = [
    "row",
    "kept",
    "size",
    "start",
    "shard",
    "matches",
    "cleaned",
    "n_words",
    "group",
    "a.b",
]


def generate_words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with random replacements, insertions and deletions."""
    words = list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randint(0, 1)] = generate_words(rng, rng.randint(0, 1))
    return words


def generate_corpus_with_duplicates(seed: int, count: int = 250) -> Texts:
    """Generate a corpus with random IDs, exact, near and partial duplicates, and two copies of each edge-case text."""
    rng = random.Random(seed)
    docs = [generate_words(rng, 120)]
    for _ in range(count):
        source = rng.choice(docs)
        start = rng.randint(0, 60)
        partial_copy = (
            generate_words(rng, rng.randint(0, 30))
            + source[start : start + rng.randint(20, 110)]
        )
        partial_copy += generate_words(rng, rng.randint(0, 30))
        new_doc = [
            word + rng.choice(["", "", "", "", ".\n"])
            for word in generate_words(rng, rng.randint(1, 200))
        ]
        docs.append(
            rng.choice(
                [
                    source,
                    partial_copy,
                    new_doc,
                    apply_random_edits(rng, source, 1),
                    apply_random_edits(rng, source, rng.randint(1, 6)),
                ]
            )
        )
    texts = [" ".join(words) for words in docs] + 2 * EDGE_CASE_TEXTS
    return dict(zip(rng.sample(range(-1000, 2**40), len(texts)), texts))


def create_documents_df(
    spark: SparkSession, texts: Texts, num_partitions: int = 3
) -> DataFrame:
    return create_literal_df(
        spark, texts.items(), "doc_id bigint, text string"
    ).repartition(num_partitions)


def collect_by_doc_id(df: DataFrame, *columns: str) -> dict:
    """Collect ``columns`` into a dict keyed by doc_id, asserting that doc_id is unique."""
    rows = [
        (doc, tuple(values) if values[1:] else values[0])
        for doc, *values in df.select("doc_id", *columns).collect()
    ]
    assert len(dict(rows)) == len(rows)
    return dict(rows)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def load_reference_tokenizer(filename: str = "byte_bpe_50k.json") -> Tokenizer:
    tokenizer = Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], filename)))
    tokenizer.encode_special_tokens = True
    return tokenizer


def tokenize_texts(texts: Texts, eos_id: int) -> dict[int, list[int]]:
    tokenizer = load_reference_tokenizer()
    return {
        doc: [*tokenizer.encode(texts[doc] or "", add_special_tokens=False).ids, eos_id]
        for doc in sorted(texts)
    }


def deduplicate_lines(texts: Texts) -> dict[int, tuple[str, int, int]]:
    def normalize(line: str) -> str:
        return line.strip(" \t\n\x0b\x0c\r").translate(_LOWER)

    doc_lines = {doc: (text or "").split("\n") for doc, text in texts.items()}
    docs_by_key = defaultdict(set)
    for doc, lines in doc_lines.items():
        for line in lines:
            docs_by_key[normalize(line)].add(doc)
    deduped = {
        doc: [
            x
            for x in lines
            if len(normalize(x)) < 10 or doc == min(docs_by_key[normalize(x)])
        ]
        for doc, lines in doc_lines.items()
    }
    return {
        doc: ("\n".join(deduped[doc]), len(lines), len(lines) - len(deduped[doc]))
        for doc, lines in doc_lines.items()
    }


def build_shingle_set(text: str | None, width: int = 5) -> set[tuple]:
    words = split_words((text or "").translate(_LOWER))
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def compute_jaccard_components(
    texts: Texts, width: int = 5, threshold_pct: int = 80
) -> dict[int, tuple[int, int]]:
    shingles = {doc: build_shingle_set(text, width) for doc, text in texts.items()}
    labels = {doc: doc for doc in texts}
    for left, right in combinations(texts, 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingles[left]) + len(shingles[right]) - overlap
        ):
            low, high = sorted((labels[left], labels[right]))
            labels = {
                doc: low if label == high else label for doc, label in labels.items()
            }
    return {doc: (len(shingles[doc]), labels[doc]) for doc in texts}


def find_duplicate_positions(
    sequences: dict[int, tuple | bytes], width: int
) -> dict[int, set[int]]:
    """Return each sequence's positions covered by a window that also occurs in a sequence with a lower ID."""
    seen, duplicates = set(), {}
    for doc in sorted(sequences):
        windows = [
            sequences[doc][i : i + width]
            for i in range(len(sequences[doc]) - width + 1)
        ]
        duplicates[doc] = {
            pos
            for i, window in enumerate(windows)
            if window in seen
            for pos in range(i, i + width)
        }
        seen.update(windows)
    return duplicates


def count_words_in_repeated_ngrams(words: list[str], width: int) -> int:
    ngrams = [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]
    counts = Counter(ngrams)
    return len(
        {
            pos
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for pos in range(i, i + width)
        }
    )
