"""Byte-pair encoding and decoding of whole texts.

White space always ends a token, so a text is encoded stretch by stretch and each task remembers
the stretches that it has seen.  A long stretch without white space is encoded as a tree: it is
halved down to leaves, the leaves are encoded in parallel, and neighbours are then joined.  Around
each join a window is encoded again and widened until its tokens agree exactly with those of the
left part and of the right part; only tokens between the two agreements are replaced.
"""

from __future__ import annotations

import os
import unicodedata
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ruleweave.llm.frames import add_columns

LEAF_CHARS = 2_000      # longest stretch that is encoded in one go
WINDOW_CHARS = 64       # first window on each side of a join
BATCH_WORDS = 2_000     # stretches whose full encodings, far larger than their ids, are held at once
REMEMBERED = 48_000_000 # bytes of stretches and their tokens that one task remembers
ENTRY_BYTES = 200       # what a remembered stretch takes besides its own bytes


def default_tokenizer() -> str:
    """The lower-case word tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@dataclass
class Part:
    """Tokens of ``text[start:end]``, with each token's place in the whole text."""
    start: int
    end: int
    tokens: list[tuple[int, int, int]]  # id, start, end


def splits_cleanly(text: str, at: int) -> bool:
    """Whether Unicode composition treats the two sides of ``at`` independently."""
    if text[at] < "\x80" or not 0 < at < len(text):
        return True
    if unicodedata.combining(text[at]):
        return False
    nfc = lambda s: unicodedata.normalize("NFC", s)
    return nfc(text[max(0, at - 3):at + 1]) == nfc(text[max(0, at - 3):at]) + nfc(text[at])


def clean_starts(tokens: list[tuple[int, int, int]]) -> set[tuple[int, int, int]]:
    """Tokens that begin where the one before ended, so not within a character."""
    return {b for a, b in zip([(0, 0, tokens[0][1])] + tokens, tokens) if a[2] == b[1]} if tokens else set()


@lru_cache(maxsize=1)
def tokenizer_at(path: str) -> tuple[Tokenizer, list[str]]:
    """The tokenizer and its tokens' texts; each worker process reads the file once."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer, [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size(with_added_tokens=True))]


class TextCodec:
    """Encodes and decodes texts with one tokenizer file."""

    def __init__(self, path: str, leaf_chars: int = LEAF_CHARS):
        self.tokenizer, self.names = tokenizer_at(path)
        self.leaf_chars = leaf_chars
        self.seen: dict[bytes, bytes] = {}
        self.held = 0

    def remember(self, word: bytes, ids: bytes) -> None:
        self.seen[word] = ids
        self.held += ENTRY_BYTES + len(word) + len(ids)

    def forget_all_but(self, words: set[bytes]) -> None:
        """Free what was remembered of earlier texts, except for these stretches."""
        earlier, self.seen, self.held = self.seen, {}, 0
        for word in words & earlier.keys():
            self.remember(word, earlier[word])

    def encode_all(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text."""
        stretches = [t.encode().split() for t in texts]
        present = set().union(*stretches)
        if self.held > REMEMBERED:
            self.forget_all_but(present)
        new = list(present - self.seen.keys())
        long = [w for w in new if len(w) > self.leaf_chars]
        new = [w for w in new if len(w) <= self.leaf_chars]
        for start in range(0, len(new), BATCH_WORDS):
            some = new[start:start + BATCH_WORDS]
            for word, found in zip(some, self.tokenizer.encode_batch_fast([w.decode() for w in some], add_special_tokens=False)):
                self.remember(word, array("i", found.ids).tobytes())
        once = {w: np.array(self.encode_long(w.decode()), np.int32).tobytes() for w in long}
        known = self.seen if not once else {**self.seen, **once}
        return [np.frombuffer(b"".join([known[w] for w in words]), np.int32) for words in stretches]

    def encode_long(self, text: str) -> list[int]:
        """Token ids of a text of any length, by joining the leaves of its tree of halves."""
        parts = self.encode_parts(text, self.leaves(text, 0, len(text)))
        while len(parts) > 1:
            joined = [self.join(text, a, b) for a, b in zip(parts[::2], parts[1::2])]
            parts = joined + parts[len(joined) * 2:]
        return [t[0] for t in parts[0].tokens] if parts else []

    def leaves(self, text: str, start: int, end: int) -> list[tuple[int, int]]:
        if end - start > self.leaf_chars:
            half = next((m for m in range((start + end) // 2, end) if splits_cleanly(text, m)), None)
            if half:
                return self.leaves(text, start, half) + self.leaves(text, half, end)
        return [(start, end)] if end > start else []

    def encode_parts(self, text: str, ranges: list[tuple[int, int]]) -> list[Part]:
        found = self.tokenizer.encode_batch([text[a:b] for a, b in ranges], add_special_tokens=False)
        return [Part(a, b, [(i, a + s, a + e) for i, (s, e) in zip(f.ids, f.offsets)])
                for (a, b), f in zip(ranges, found)]

    def join(self, text: str, left: Part, right: Part) -> Part:
        """Tokens of two neighbouring parts as if encoded together.

        Whether two neighbouring tokens stand in an encoding depends on these two alone.  So where
        the window's tokens meet equal ones of both parts, every neighbouring pair is right.
        """
        reach = WINDOW_CHARS
        while True:
            starts = clean_starts(left.tokens)
            i = next((i for i in range(len(left.tokens) - 1, 0, -1) if left.tokens[i][1] <= left.end - reach
                      and left.tokens[i] in starts and splits_cleanly(text, left.tokens[i][1])), 0)
            a = left.tokens[i][1] if i else left.start
            b = next((b for b in range(right.start + reach, right.end) if splits_cleanly(text, b)), right.end)
            window = self.encode_parts(text, [(a, b)])[0].tokens
            if i == 0 or window and window[0] == left.tokens[i]:
                if b == right.end:
                    return Part(left.start, right.end, left.tokens[:i] + window)
                common = clean_starts(window) & clean_starts(right.tokens)
                if common:
                    meet = min(common, key=lambda t: t[1])
                    return Part(left.start, right.end, left.tokens[:i] + window[:window.index(meet)]
                                + right.tokens[right.tokens.index(meet):])
            reach *= 2

    def decode_all(self, ids: list[np.ndarray]) -> list[str]:
        """The text that each list of token ids stands for, special tokens included."""
        if self.tokenizer.decoder is None:  # then tokens are joined by spaces
            return [" ".join([self.names[i] for i in x.tolist()]) for x in ids]
        return self.tokenizer.decode_batch([x.tolist() for x in ids], skip_special_tokens=False)


def task_codec(path: str) -> TextCodec:
    """A codec for one Spark task: the tokenizer's own threads would only compete with other tasks for their cores."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TextCodec(path)


def encode(docs: DataFrame, tokenizer_path: str | None = None, text_col: str = "text",
           decoded: bool = False) -> DataFrame:
    """Add ``token_ids`` (array of int) to every row and, if asked for, ``decoded_text``.

    A null text counts as empty; an empty text has no tokens and decodes to an empty text.  Equal
    texts get equal tokens.  Rows, nulls and extra columns stay as they are, except that existing
    columns of the added names are replaced.  The tokenizer file must be readable on every worker.
    """
    path = tokenizer_path or default_tokenizer()

    def prepare():
        codec = task_codec(path)

        def compute(texts: list[str]) -> list[pa.Array]:
            ids = codec.encode_all(texts)
            ends = np.cumsum([0] + [len(x) for x in ids]).astype(np.int32)
            flat = pa.array(np.concatenate(ids) if ids else np.zeros(0, np.int32))
            out = [pa.ListArray.from_arrays(pa.array(ends), flat)]
            return out + [pa.array(codec.decode_all(ids), pa.string())] if decoded else out
        return compute

    return add_columns(docs, "token_ids array<int>" + ", decoded_text string" * decoded, prepare, text_col)


def decode(tokens: DataFrame, tokenizer_path: str | None = None, ids_col: str = "token_ids") -> DataFrame:
    """Add ``decoded_text`` to rows that hold token ids; null ids decode to an empty text."""
    path = tokenizer_path or default_tokenizer()

    def run(series: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = task_codec(path)
        for ids in series:
            yield pd.Series(codec.decode_all([np.zeros(0, int) if x is None else np.asarray(x) for x in ids]))

    return tokens.withColumn("decoded_text", F.pandas_udf(run, "string")(ids_col))


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode every document; give token counts and digests of ids and decoded text."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    coded = encode(docs, decoded=True)
    joined = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return coded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                        F.sha2(joined, 256).alias("ids_sha256"),
                        F.sha2("decoded_text", 256).alias("decoded_sha256"))
