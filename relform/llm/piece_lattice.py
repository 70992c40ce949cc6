"""The best ways to cut texts into the pieces of a SentencePiece model, and back to text.

A text's possible cuts form a lattice; a cut's score is the sum of its pieces' scores.  The
model ranks its pieces by how frequent they were when it was made, but ranks cannot be added up.
By Zipf's law a piece's share of all pieces falls as one over its rank, so the score is minus the
logarithm of the rank, and a cut's score is the log probability of its pieces.  A forward Viterbi pass finds the best score of every beginning of a word.  These scores are
exact estimates for an A* search from the word's end backwards, so it visits the cuts in
order of their score and stops after the ``n`` best.

No piece reaches from a word over the space after it, so a text's lattice falls into those of
its words, each with all spaces before it: some pieces stand for several spaces.  The forward
pass runs over all distinct words of a batch at once and also finds what each word's second
cut loses.  Only the few words of a text that lose least can be cut otherwise in one of its
``n`` best cuts; these alone are searched backwards.
"""

from __future__ import annotations

import heapq
import math
import os
from collections.abc import Callable
from itertools import chain, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relform.llm.tables import python_workers_find_package, read
from relform.llm.words import Words, by_parts, gather, split_words

MODEL = "piece_bpe_32k.model"
SPACE = "▁"
BEST = 3

_REMEMBERED = 20_000
"""Most words a Python worker keeps with all their cuts (about 15 MB)."""

_WORDS_KNOWN = 300_000
"""A worker keeps the best cut of up to twice as many words (about 150 MB), the latest ones."""

_TEXT_AT_ONCE = 4 << 20
"""Bytes of text cut at a time: the more, the more often a word is met again."""

_LONG_WORD = 64
"""Longer words are searched one by one."""

_CHANGE = pa.struct([("word", pa.int32()), ("ids", pa.list_(pa.int32()))])
_CUTS = pa.struct([
    ("ids", pa.binary()), ("score", pa.float64()), ("model_ids", pa.binary()), ("same_text", pa.bool_()),
    ("others", pa.list_(pa.struct([("score", pa.float64()), ("changes", pa.list_(_CHANGE))]))),
])
CUTS = "ids binary, score double, model_ids binary, same_text boolean, others array<struct<score:double, changes:array<struct<word:int, ids:array<int>>>>>"

Cut = tuple[float, tuple[int, ...]]


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL)


def with_spaces_before(words: Words) -> Words:
    """Words with the spaces before them, but for the first one; spaces that end a text are a
    word of their own."""
    last = np.array([w != "" for w in words.distinct], bool)[words.index]
    last[words.start[1:] - 1] = True
    ends = np.flatnonzero(last)
    if len(ends) == len(last):
        return words
    spaces = np.diff(ends, prepend=-1) - 1
    keys, index = np.unique(spaces * len(words.distinct) + words.index[ends], return_inverse=True)
    distinct = [" " * n + words.distinct[i] for n, i in (divmod(k, len(words.distinct)) for k in keys.tolist())]
    return Words(np.searchsorted(ends, words.start), index, distinct)


def _sliced(ids: np.ndarray, lengths: np.ndarray) -> list[bytes]:
    """One after the other, the next ``lengths`` ids in four little-endian bytes each."""
    whole, ends = ids.astype("<u4").tobytes(), (np.cumsum(lengths) * 4).tolist()
    return [whole[a:b] for a, b in zip([0, *ends], ends)]


class PieceLattice:
    """Pieces with their scores; characters without a piece fall back to their bytes."""

    def __init__(self, pieces: list[tuple[str, float]], byte_ids: list[int], model=None):
        """``pieces``: text and score by id (unused ids have an empty text); ``byte_ids``: the
        ids of the 256 byte pieces; ``model``: the SentencePiece model, for its own cuts."""
        self.model = model
        self.recent: dict[str, tuple[bytes, float, float, bytes]] = {}
        self.older: dict[str, tuple[bytes, float, float, bytes]] = {}
        self.pieces = {p: (i, s) for i, (p, s) in enumerate(pieces) if p}
        self.longest = max(map(len, self.pieces), default=1)
        self.byte_ids = byte_ids
        self.byte_score = min((s for _, s in self.pieces.values()), default=0.0) - 10
        self.known: dict[tuple[str, int], list[Cut]] = {}
        # Characters of one byte without a piece are pieces of their own here.
        self.edges = dict(self.pieces) | {
            chr(b): (byte_ids[b], self.byte_score) for b in range(128) if chr(b) not in self.pieces
        }
        self._build_tree()
        spelled = [p.replace(SPACE, " ").encode() for p, _ in pieces]
        for value, i in enumerate(byte_ids):
            spelled[i] = bytes([value])
        self.bytes = np.frombuffer(b"".join(spelled), np.uint8)
        self.start = np.append(0, np.cumsum([len(p) for p in spelled]))

    @classmethod
    def load(cls, path: str) -> "PieceLattice":
        """The pieces of a model file whose scores are ranks, 0 being the first and -1 the next."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        usable = lambda i, p: not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or SPACE in p.lstrip(SPACE))
        # The constant makes the shares of all ranks add up to about one.
        every = math.log(math.log(len(model)) + 0.58)
        scores = [-math.log(1 - min(0.0, model.get_score(i))) - every for i in range(len(model))]
        pieces = [(p if usable(i, p) else "", scores[i]) for i in range(len(model)) for p in [model.id_to_piece(i)]]
        return cls(pieces, [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], model)

    def best_cuts(self, word: str, n: int) -> list[Cut]:
        """Up to ``n`` cuts of a space followed by ``word``, best first, ties by their pieces."""
        own, pieces, longest = " " + word, self.pieces, self.longest
        # A space sign in the text itself is spelled in bytes, as it is no space.
        text = own.translate({ord(" "): SPACE, ord(SPACE): "\U0010ffff"})
        best = [0.0] + [-np.inf] * len(text)
        into: list[list[tuple[int, float, tuple[int, ...]]]] = [[]]
        for j in range(1, len(text) + 1):
            edges = []
            for i in range(max(0, j - longest), j):
                found = pieces.get(text[i:j])
                if found:
                    edges.append((i, found[1], (found[0],)))
            if text[j - 1] not in pieces:
                spelled = tuple(self.byte_ids[b] for b in own[j - 1].encode())
                edges.append((j - 1, self.byte_score * len(spelled), spelled))
            best[j] = max(best[i] + s for i, s, _ in edges)
            into.append(edges)
        order, cuts = count(), []
        # No place is on more than n ways worth following, however many cuts score the same.
        left = [n] * (len(text) + 1)
        heap = [(-best[-1], len(text), next(order), 0.0, None)]
        while heap and len(cuts) < n:
            _, j, _, behind, tail = heapq.heappop(heap)
            if not left[j]:
                continue
            left[j] -= 1
            if j == 0:
                ids: list[int] = []
                while tail:
                    ids.extend(tail[0])
                    tail = tail[1]
                cuts.append((behind, tuple(ids)))
                continue
            for i, score, piece in into[j]:
                heapq.heappush(heap, (-(best[i] + score + behind), i, next(order), score + behind, (piece, tail)))
        return cuts

    def _build_tree(self) -> None:
        """The pieces as a prefix tree: sorted keys of (node, character) and the nodes they lead to."""
        nodes: dict[str, int] = {"": 0}
        for piece in self.edges:
            for i in range(1, len(piece) + 1):
                nodes.setdefault(piece[:i], len(nodes))
        steps = sorted((nodes[p[:-1]] << 21 | ord(p[-1]), n) for p, n in nodes.items() if p)
        self.steps = np.array([k for k, _ in steps], np.int64)
        self.leads = np.array([n for _, n in steps], np.int64)
        # Steps by ASCII letters, the most frequent ones, are looked up without a search.
        self.ascii = np.full((len(nodes), 128), -1, np.int32)
        near = (self.steps & 0x1FFFFF) < 128
        self.ascii[self.steps[near] >> 21, self.steps[near] & 0x1FFFFF] = self.leads[near]
        self.node_id, self.node_score = np.full(len(nodes), -1), np.full(len(nodes), -np.inf)
        for piece, (i, score) in self.edges.items():
            self.node_id[nodes[piece]], self.node_score[nodes[piece]] = i, score

    def _next(self, node: np.ndarray, letter: np.ndarray) -> np.ndarray:
        """The nodes that letters lead to, or -1."""
        to = self.ascii[node, np.minimum(letter, 127)]
        far = np.flatnonzero(letter >= 127)
        if len(far):
            key = node[far].astype(np.int64) << 21 | letter[far]
            at = np.minimum(np.searchsorted(self.steps, key), len(self.steps) - 1)
            to[far] = np.where(self.steps[at] == key, self.leads[at], -1)
        return to

    def _forward(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The best cut of each word (all of one length) as a row of ids, empty places being -1, its
        score and what the second cut loses.  A word without a cut has an empty row."""
        size, n = len(words[0]) + 1, len(words)
        text = np.frombuffer("".join(SPACE + w for w in words).encode("utf-32-le"), "<u4").astype(np.int64).reshape(n, size)
        text[:, 1:][text[:, 1:] == ord(SPACE)] = 0x1FFFFF  # no space, so no piece has it
        text[text == ord(" ")] = ord(SPACE)
        best, second = np.full((size + 1, n), -np.inf), np.full((size + 1, n), -np.inf)
        best[0] = 0
        piece, back = np.full((size + 1, n), -1), np.zeros((size + 1, n), np.int64)
        for i in range(size):
            word = np.flatnonzero(best[i] > -np.inf)
            node = np.zeros(len(word), np.int32)
            for j in range(i, size):
                node = self._next(node, text[word, j])
                word, node = word[node >= 0], node[node >= 0]
                if not len(word):
                    break
                first, other = best[i, word] + self.node_score[node], second[i, word] + self.node_score[node]
                old = best[j + 1, word]
                second[j + 1, word] = np.maximum(np.minimum(old, first), np.maximum(second[j + 1, word], other))
                better = first > old
                won = word[better]
                best[j + 1, won], piece[j + 1, won], back[j + 1, won] = first[better], self.node_id[node[better]], i
        ids, at, going = np.full((n, size), -1), np.full(n, size), np.arange(n)
        for place in range(size - 1, -1, -1):
            going = going[(at[going] > 0) & (piece[at[going], going] >= 0)]
            if not len(going):
                break
            ids[going, place], at[going] = piece[at[going], going], back[at[going], going]
        ids[at > 0] = -1
        with np.errstate(invalid="ignore"):
            return ids, best[size], np.where(second[size] > -np.inf, best[size] - second[size], np.inf)

    def best_of(self, words: list[str]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
        """For each word its best cut (four bytes an id), the cut's score and what the second loses."""
        coded = [b""] * len(words)
        score, loss = np.zeros(len(words)), np.full(len(words), np.inf)
        sizes = np.array([len(w) for w in words], np.int64)
        order = np.argsort(sizes, kind="stable")
        for group in np.split(order, np.flatnonzero(np.diff(sizes[order])) + 1):
            if len(group) and sizes[group[0]] <= _LONG_WORD:
                ids, score[group], loss[group] = self._forward([words[i] for i in group])
                for i, own in zip(group.tolist(), _sliced(ids[ids >= 0], (ids >= 0).sum(1))):
                    coded[i] = own
        for i, own in enumerate(coded):
            if not own:  # very long, or with characters that have no piece
                cuts = self.best_cuts(words[i], 2)
                coded[i], score[i] = np.array(cuts[0][1], "<u4").tobytes(), cuts[0][0]
                loss[i] = cuts[0][0] - cuts[1][0] if len(cuts) > 1 else np.inf
        return coded, score, loss

    def _cuts(self, word: str, best: tuple[int, ...], score: float, n: int) -> list[Cut]:
        """``best`` and the next ``n - 1`` cuts."""
        if (word, n) not in self.known:
            if len(self.known) >= _REMEMBERED:
                self.known.clear()
            self.known[word, n] = self.best_cuts(word, n)
        return [(score, best), *(c for c in self.known[word, n] if c[1] != best)][:n]

    def _known(self, words: list[str]) -> list[tuple[bytes, float, float, bytes]]:
        """For each word the ids of its best cut, its score, what the second cut loses, and the
        ids of the model's own cut.  Words met lately are not cut again."""
        if len(self.recent) > _WORDS_KNOWN:
            self.recent, self.older = {}, self.recent
        found = [self.recent.get(w) or self.older.get(w) for w in words]
        new = [w for w, f in zip(words, found) if f is None]
        if new:
            coded, score, loss = self.best_of(new)
            cut = iter(zip(coded, score.tolist(), loss.tolist(), self._own(new)))
            found = [f or next(cut) for f in found]
        self.recent.update(zip(words, found))
        return found

    def _own(self, words: list[str]) -> list[bytes]:
        """The model's own cuts; an empty word is the single space that ends a text."""
        if self.model is None:
            return [b""] * len(words)
        own = [ids or [self.model.piece_to_id(SPACE)] for ids in self.model.encode(words, num_threads=1)]
        return _sliced(np.fromiter(chain.from_iterable(own), np.int64), np.fromiter(map(len, own), np.int64))

    def encode_batch(self, texts: pa.Array, n: int) -> pa.Array:
        words = with_spaces_before(split_words(texts))
        coded, scores, losses, own = zip(*self._known(words.distinct)) if words.distinct else ((), (), (), ())
        score, loss = np.array(scores, float), np.array(losses, float)
        ids = lambda w: tuple(np.frombuffer(coded[w], "<u4").tolist())
        (table, start), (own_table, own_start) = (
            (np.frombuffer(b"".join(cuts), "<u4"), np.append(0, np.cumsum([len(c) // 4 for c in cuts])).astype(np.int64)) for cuts in (coded, own)
        )
        rows = []
        # An empty text has no pieces; one that holds the sign for spaces can have some across its words.
        special = pc.or_(pc.equal(texts, ""), pc.match_substring(texts, SPACE)).to_pylist()
        for nth, (a, b) in enumerate(zip(words.start, words.start[1:])):
            index = words.index[a:b]
            whole = self.model is not None and special[nth]
            total = float(score[index].sum())
            cuts = lambda w: self._cuts(words.distinct[index[w]], ids(index[w]), float(score[index[w]]), n)
            rows.append({
                "ids": gather(table, start, index).tobytes(), "score": total,
                "model_ids": np.array(self.model.encode(texts[nth].as_py()), "<u4").tobytes() if whole
                else gather(own_table, own_start, index).tobytes(),
                "others": [
                    {"score": total - lost, "changes": [{"word": w, "ids": own} for w, own in changes]}
                    for lost, changes in self._combine(loss[index], cuts, n)[1:]
                ],
            })
        # Decoding here saves moving the ids to another pass.
        same = pc.equal(self.decode_batch(pa.array([r["ids"] for r in rows], pa.binary())), texts.cast(pa.binary()))
        for row, equal in zip(rows, same.to_pylist()):
            row["same_text"] = equal
        return pa.array(rows, _CUTS)

    @staticmethod
    def _combine(loss: np.ndarray, cuts: Callable[[int], list[Cut]], n: int) -> list[tuple[float, tuple]]:
        """The ``n`` best cuts of a text as what they lose and which words they cut otherwise.

        Only the ``n - 1`` words whose second cut loses least can matter: changing any other
        word loses at least as much as each of these changes alone.
        """
        least = np.argpartition(loss, n - 2)[: n - 1] if len(loss) >= n > 1 else np.arange(len(loss))
        chosen = [(0.0, ())]
        for w in sorted(least[np.isfinite(loss[least])].tolist()):
            own = cuts(w)
            chosen = heapq.nsmallest(n, [
                (lost + own[0][0] - s, changes + (((w, ids),) if k else ()))
                for lost, changes in chosen for k, (s, ids) in enumerate(own)
            ])
        return chosen

    def decode_batch(self, coded: pa.Array) -> pa.Array:
        def text(ids: pa.Buffer) -> bytes:
            return gather(self.bytes, self.start, np.frombuffer(ids, "<u4")).tobytes()[1:]

        return pa.array((text(c.as_buffer()) for c in coded), pa.binary())


_models: dict[str, PieceLattice] = {}


def lattice(path: str) -> PieceLattice:
    if path not in _models:
        _models[path] = PieceLattice.load(path)
    return _models[path]


def encode(text: Column, n: int, model: str) -> Column:
    """The ``n`` best cuts of each text: ``ids`` (four little-endian bytes each) and ``score`` of
    the best, ``model_ids`` of the model's own cut, ``same_text`` (whether decoding the best cut
    gives the text again), and for each of the ``others`` its score and the words (from 0, each with all spaces before it) that it cuts otherwise.  NULL counts as empty;
    the best cut of an empty text is the piece of one space."""

    @F.arrow_udf(CUTS)
    def cuts(texts: pa.Array) -> pa.Array:
        return by_parts(texts, lambda part: lattice(model).encode_batch(part, n), _CUTS, _TEXT_AT_ONCE)

    return cuts(F.coalesce(text, F.lit("")))


def decode(ids: Column, model: str) -> Column:
    """The text, as UTF-8 bytes, that ``ids`` stand for."""

    @F.arrow_udf("binary")
    def text(coded: pa.Array) -> pa.Array:
        return by_parts(coded, lattice(model).decode_batch, pa.binary())

    return text(ids)


def cut_documents(
    docs: DataFrame, n: int = BEST, id_column: str = "doc_id", text_column: str = "text", model: str | None = None
) -> DataFrame:
    """The id column and the fields that :func:`encode` gives for every text."""
    python_workers_find_package(docs.sparkSession)
    path = model or default_model()
    return docs.select(F.col(id_column), encode(F.col(text_column), n, path).alias("cuts")).select(F.col(id_column), "cuts.*")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """The three best cuts of every document: the best one's length and checksum, all scores, where
    the others differ, and length and checksum of the model's own cut."""
    cut = cut_documents(read(spark, folder, "documents").select("doc_id", "text"))
    return cut.select(
        "doc_id", F.expr("length(ids) div 4").alias("pieces"), F.crc32("ids").alias("ids_crc32"), "score", "others", "same_text",
        F.expr("length(model_ids) div 4").alias("model_pieces"), F.crc32("model_ids").alias("model_ids_crc32"),
    )
