"""Token ids of whole texts under a byte-level BPE vocabulary."""

from __future__ import annotations

import json
import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relform.llm.tables import python_workers_find_package
from relform.llm.words import by_parts, gather, split_words

VOCABULARY = "byte_bpe_50k.json"
END_OF_TEXT = 2

SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
"""How byte-level BPE vocabularies of this kind cut a text before merging bytes."""

_UNEVEN_SPACE = r"(?:^|{0}){0}|{0}$".format(
    r"[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)
"""White space at either end of a text or next to other white space."""

_WORDS_AT_ONCE = 1 << 20

_encoders: dict[str, "WordEncoder"] = {}


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def _byte_of_character() -> dict[str, int]:
    """The vocabulary file spells bytes as characters: printable Latin-1 ones as
    themselves, the rest, in order, from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


class WordEncoder:
    """Encodes a batch of texts, each distinct word once.

    No token spans the border between a word and the single space before the next one, so a
    text whose white space comes in single characters is encoded by its words; other texts
    are encoded whole, and so are those that contain one of the vocabulary's added tokens.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            stored = json.load(f)
        vocabulary = stored["model"]["vocab"]
        added = {token["content"]: token["id"] for token in stored.get("added_tokens", [])}
        spelled = _byte_of_character()
        # Ids follow the merge rules, so merging by smallest id is merging by rule order.
        # Added tokens are found before merging; their names are not spelled as mergeable text.
        ranks = {
            bytes(spelled[c] for c in piece): i for piece, i in vocabulary.items()
            if piece not in added
        }
        self.bpe = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)
        self.encoded_whole = "|".join([_UNEVEN_SPACE, *map(re.escape, added)])
        self.opens_word = np.zeros(max(ranks.values()) + 1, bool)
        self.opens_word[[i for piece, i in ranks.items() if piece[:1] == b" "]] = True

    def encode(self, text: str) -> np.ndarray:
        return self.bpe.encode_to_numpy(text, allowed_special="all")

    def encode_batch(self, texts: pa.Array) -> pa.Array:
        """Each text's ids as binary, four little-endian bytes an id."""
        whole = pc.match_substring_regex(texts, self.encoded_whole)
        words = split_words(pc.if_else(whole, "", texts))
        # A text's first word has no space before it; texts encoded whole count as such.
        alone = [
            self.encode(text if uneven else text.partition(" ")[0])
            for text, uneven in zip(texts.to_pylist(), whole.to_pylist())
        ]
        used = np.zeros(len(words.distinct), bool)
        inner = np.ones(len(words.index), bool)
        inner[words.start[:-1]] = False
        used[words.index[inner]] = True
        spaced = self.encode("".join(" " + w for w, u in zip(words.distinct, used.tolist()) if u))
        lengths = np.zeros(len(used) + len(alone), np.int64)
        lengths[: len(used)][used] = np.diff(np.append(np.flatnonzero(self.opens_word[spaced]), len(spaced)))
        lengths[len(used) :] = [len(ids) for ids in alone]
        table, start = np.concatenate([spaced, *alone]), np.append(0, np.cumsum(lengths))
        index = words.index.astype(np.int64)
        index[words.start[:-1]] = len(used) + np.arange(len(alone))
        ids = [gather(table, start, index[i : i + _WORDS_AT_ONCE]) for i in range(0, len(index), _WORDS_AT_ONCE)]
        ends = np.append(0, np.cumsum(lengths[index]))[words.start] * 4
        return pa.Array.from_buffers(
            pa.large_binary(), len(texts), [None, pa.py_buffer(ends), pa.py_buffer(np.concatenate(ids))]
        )


def encoder(path: str) -> WordEncoder:
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def token_ids(text: Column, vocabulary: str) -> Column:
    """The ids of each text as binary, four little-endian bytes an id; NULL counts as empty."""

    @F.arrow_udf("binary")
    def ids(texts: pa.Array) -> pa.Array:
        encode = encoder(vocabulary).encode_batch
        return by_parts(texts, lambda part: encode(part).cast(pa.binary()), pa.binary())

    return ids(F.coalesce(text, F.lit("")))


def token_pieces(
    docs: DataFrame,
    length: int,
    id_column: str = "doc_id",
    text_column: str = "text",
    vocabulary: str | None = None,
    end_id: int = END_OF_TEXT,
) -> DataFrame:
    """Each document's ids followed by ``end_id``, in pieces of at most ``length`` tokens.

    Columns: the id column, ``piece`` (from 0), ``start`` (ids of the document before it),
    ``length`` and ``ids`` (binary, four little-endian bytes an id).  Only documents longer
    than ``length`` are cut; their first piece takes what does not fill a whole one.
    """
    python_workers_find_package(docs.sparkSession)
    end = F.lit(bytearray(end_id.to_bytes(4, "little")))
    whole = docs.select(
        F.col(id_column), F.concat(token_ids(F.col(text_column), vocabulary or default_vocabulary()), end).alias("ids")
    ).withColumn("tokens", F.expr("length(ids) div 4"))
    first = f"(tokens - 1) % {length} + 1"
    pieces = whole.select(
        "*", F.explode(F.expr(f"sequence(0L, (tokens - 1) div {length})")).alias("piece")
    ).withColumns({
        "start": F.expr(f"if(piece = 0, 0, {first} + (piece - 1) * {length})"),
        "length": F.expr(f"if(piece = 0, {first}, {length})"),
    })
    return pieces.select(
        F.col(id_column), F.col("piece").cast("int").alias("piece"), "start", F.col("length").cast("long").alias("length"),
        F.expr("substring(ids, cast(start * 4 + 1 as int), cast(length * 4 as int))").alias("ids"),
    )
