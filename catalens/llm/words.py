"""Words and word shingles of many texts at once, in arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc


def in_slices(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, for work that needs many times the memory of its texts."""
    for batch in batches:
        for first in range(0, batch.num_rows, rows):
            yield batch.slice(first, rows)


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All words of the texts, dictionary-encoded, and where each text's words start (one entry more than texts).

    A-Z are lower-cased; words stand between blanks and the control characters
    0x09 to 0x0D. Null texts have no words.
    """
    lists = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    words = lists.values if lists.offset == 0 else lists.flatten()
    starts = lists.offsets.to_numpy().astype(np.int64)
    starts -= starts[0]
    real = pc.greater(pc.binary_length(words), 0).to_numpy(zero_copy_only=False)
    if not real.all():
        starts = np.concatenate(([0], np.cumsum(real)))[starts]
        words = words.filter(pa.array(real))
    return words.dictionary_encode(), starts


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64 bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct 64-bit hashes of its runs of ``width`` words.

    A text with fewer words has its whole sequence as one shingle; without
    words the set is empty.
    """
    words, starts = split_words(texts)
    by_word = pd.util.hash_array(words.dictionary.to_numpy(zero_copy_only=False).astype(object), categorize=False)
    hashes = by_word[words.indices.to_numpy()] if len(words) else np.zeros(0, np.uint64)
    for first, past in zip(starts[:-1], starts[1:]):
        own = hashes[first:past]
        runs = min(width, len(own))
        if not runs:
            yield own
            continue
        joined = np.full(len(own) - runs + 1, runs, np.uint64)
        for k in range(runs):
            joined = mixed(joined + own[k : len(own) - runs + 1 + k])
        yield np.unique(joined)
