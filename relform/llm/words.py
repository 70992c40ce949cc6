"""Work on the distinct words of a batch of texts instead of on every occurrence."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_TEXT_AT_ONCE = 1 << 20
"""Bytes of text split at a time, which bounds a worker's memory."""


@dataclass
class Words:
    """Texts as indexes into their distinct words; text i has ``index[start[i]:start[i + 1]]``."""

    start: np.ndarray
    index: np.ndarray
    distinct: list[str]


def split_words(texts: pa.Array, separator: str = " ") -> Words:
    lists = pc.split_pattern(texts, separator)
    start = lists.offsets.to_numpy()
    coded = lists.values.slice(start[0], start[-1] - start[0]).dictionary_encode()
    return Words(start - start[0], coded.indices.to_numpy(), coded.dictionary.to_pylist())


def in_parts(texts: pa.Array, size_of_part: int = _TEXT_AT_ONCE) -> Iterator[pa.Array]:
    """The texts in slices of about 1 MB (or another size); a longer text is a slice of its own."""
    size = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)) // size_of_part
    cuts = [0, *(np.flatnonzero(np.diff(size)) + 1).tolist(), len(texts)]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield texts.slice(a, b - a)


def gather(table: np.ndarray, start: np.ndarray, index: np.ndarray) -> np.ndarray:
    """Entries ``index`` of a ragged table, one after the other; entry i is
    ``table[start[i]:start[i + 1]]``."""
    length = np.diff(start)[index]
    end = np.cumsum(length)
    return table[np.arange(end[-1] if len(end) else 0) + np.repeat(start[index] - (end - length), length)]


def by_parts(
    texts: pa.Array, work: Callable[[pa.Array], pa.Array], result: pa.DataType, size_of_part: int = _TEXT_AT_ONCE
) -> pa.Array:
    """``work`` done on one slice after the other, to need memory for one at a time."""
    done = pa.concat_arrays([pa.array([], result), *(work(part) for part in in_parts(texts, size_of_part))])
    pa.default_memory_pool().release_unused()
    return done
