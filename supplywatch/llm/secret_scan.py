"""Secrets in texts: known shapes, and random strings that a tokenizer compresses badly.

Words and identifiers made of words cost about one token per three to five characters
under a byte-pair vocabulary; random keys cost one per one or two. A long run of
key characters with a low number of characters per token is therefore reported,
unless it is a digest or an identifier of a known form.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from supplywatch.llm.spans import SpanIndex
from supplywatch.llm.texts import Texts, code_point_ends, document_table, map_slices, split_words, text_bytes

KINDS = ("assign", "access", "hex", "random")
KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")

#: Published split pattern of the byte-level vocabularies.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

NOT_HEX = np.ones(256, dtype=bool)
NOT_HEX[list(b"0123456789abcdef")] = False
NOT_KEY = np.ones(256, dtype=bool)
NOT_KEY[list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-")] = False

#: Digests (MD5, SHA-1, SHA-2 by length), UUIDs, dates with numbers, and plain numbers.
HARMLESS = re.compile(
    r"(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|[0-9a-fA-F]{128}"
    r"|[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}|(?:sha(?:1|256|384|512)-)[A-Za-z0-9+/=]+|[0-9+/_=-]+)"
)


#: Keys without any digit are told from long names by a piece of so many letters, so many of them
#: different, and a lower number of characters per token.
LETTERS, DIFFERENT, STRICTER = re.compile(r"[A-Za-z]{16,}"), 8, 0.9


def read_ranks(path: str) -> dict[bytes, int]:
    """The token ranks of a ``.tiktoken`` vocabulary file."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def _shuffled(letters: str) -> bool:
    """Whether letters are neither a few repeated ones (numerals, gene sequences) nor mostly in alphabetical order."""
    codes = letters.lower().encode()
    in_order = sum(abs(a - b) == 1 for a, b in zip(codes, codes[1:], strict=False))
    return len(set(codes)) >= DIFFERENT and 3 * in_order < len(codes)


def looks_random(run: str, encoder: Any, max_chars_per_token: float) -> bool:
    """Whether a run of key characters is a random string rather than a word, name or digest.

    Without a digit, its long pieces of letters are judged one by one and more strictly:
    names joined by underscores or slashes also take many tokens.
    """
    if HARMLESS.fullmatch(run):
        return False
    if any(map(str.isdigit, run)):
        return len(run) < max_chars_per_token * len(encoder.encode_ordinary(run))
    limit = max_chars_per_token * STRICTER
    return any(len(x) < limit * len(encoder.encode_ordinary(x)) for x in LETTERS.findall(run) if _shuffled(x))


def shaped_secrets(text: str) -> list[tuple[str, int, int]]:
    """Assignments to secret-like names with 12 or more characters, and access key ids of 18 or more."""
    low = text.lower()
    found = []
    if any(word in low for word in KEYWORDS):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 18]
    return found


def _long_runs(texts: Texts, points: np.ndarray, outside: np.ndarray, least: int) -> list[list[tuple[int, int]]]:
    """Per text, the code point spans of runs of at least ``least`` allowed ASCII characters."""
    runs = split_words(texts, outside)
    long = np.flatnonzero(runs.ends - runs.starts >= least)
    out: list[list[tuple[int, int]]] = [[] for _ in range(len(texts))]
    for doc, start, end in zip(runs.doc[long], runs.starts[long], runs.ends[long], strict=True):
        before = points[texts.offsets[doc]]
        out[doc].append((int(points[start] - before), int(points[end] - before)))
    return out


def _joined(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{k}:{s}:{e}" for k, s, e in sorted(spans, key=lambda x: (x[1], KINDS.index(x[0]))))


def find_secrets(
    docs: DataFrame, vocabulary: str, min_random: int = 20, max_chars_per_token: float = 2.2
) -> DataFrame:
    """Secret spans of every document, in code points with exclusive ends.

    ``vocabulary`` is a ``.tiktoken`` file that the driver can read; its ranks (under
    a megabyte) are broadcast. Random strings have ``min_random`` characters or more
    and do not overlap a span of a known shape. A null text reads as empty and has no
    spans. Repeated rows each get their own result; other columns are ignored.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(vocabulary))
    loaded: dict[str, Any] = {}

    def encoder() -> Any:
        if not loaded:
            import tiktoken

            loaded["it"] = tiktoken.Encoding("keys", pat_str=SPLIT, mergeable_ranks=ranks.value, special_tokens={})
        return loaded["it"]

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = text_bytes(batch.column("text"))
        points = code_point_ends(texts)
        digests = _long_runs(texts, points, NOT_HEX, 16)
        runs = _long_runs(texts, points, NOT_KEY, min_random)
        rows = []
        for doc_id, text, hexes, keys in zip(
            batch.column("doc_id"), batch.column("text").to_pylist(), digests, runs, strict=True
        ):
            base = [*shaped_secrets(text or ""), *(("hex", s, e) for s, e in hexes)]
            known = SpanIndex((s, e) for _, s, e in base)
            free = [(s, e) for s, e in keys if not known.overlaps(s, e)]
            added = [("random", s, e) for s, e in free if looks_random(text[s:e], encoder(), max_chars_per_token)]
            kinds = [k for k, _, _ in base]
            rows.append(
                {
                    "doc_id": doc_id.as_py(),
                    **{f"n_{k}": kinds.count(k) for k in KINDS if k != "random"},
                    "n_random": len(added),
                    "base_sha256": hashlib.sha256(_joined(base).encode()).hexdigest(),
                    "spans": _joined(base + added),
                }
            )
        return pa.RecordBatch.from_pylist(rows, schema=arrow_schema)

    longs = ["doc_id", *(f"n_{k}" for k in KINDS)]
    arrow_schema = pa.schema([*((c, pa.int64()) for c in longs), ("base_sha256", pa.string()), ("spans", pa.string())])
    schema = ", ".join([*(f"{c} long" for c in longs), "base_sha256 string", "spans string"])
    return map_slices(document_table(docs), work, schema)


def secret_spans(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Secrets in all documents of ``folder``; the vocabulary defaults to the one in ``TOKENIZER_DIR``."""
    if vocabulary is None:
        folder_of_files = os.environ.get("TOKENIZER_DIR")
        if not folder_of_files:
            raise ValueError("name a .tiktoken vocabulary file, or the folder of byte_bpe_50k.tiktoken in TOKENIZER_DIR")
        vocabulary = os.path.join(folder_of_files, "byte_bpe_50k.tiktoken")
    return find_secrets(spark.read.parquet(f"{folder}/documents.parquet"), vocabulary)
