"""NumPy views of a batch of texts, for the work inside a task."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


@dataclass(frozen=True)
class TokenizedTexts:
    """The words or lines of several texts, one after the other."""

    vocabulary: pa.Array  # the distinct pieces
    codes: np.ndarray  # for each piece, its place in the vocabulary
    owners: np.ndarray  # for each piece, the number of its text
    counts: np.ndarray  # for each text, how many pieces it has

    def where(self, wanted: np.ndarray) -> TokenizedTexts:
        """Only the pieces whose entry of the vocabulary is wanted."""
        kept = wanted[self.codes]
        owners = self.owners[kept]
        counts = np.bincount(owners, minlength=len(self.counts))
        return TokenizedTexts(self.vocabulary, self.codes[kept], owners, counts)

    def totals(self, values: np.ndarray) -> np.ndarray:
        """For each text, the sum of a value that each of its pieces has."""
        return np.bincount(self.owners, values, len(self.counts))


def split_words(texts: pa.Array) -> TokenizedTexts:
    """The runs of characters between ASCII white space."""
    return _drop_empty_tokens(pc.ascii_split_whitespace(texts))


def split_lines(texts: pa.Array) -> TokenizedTexts:
    """The lines that are not empty."""
    return _drop_empty_tokens(pc.split_pattern(texts, "\n"))


def characters(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All characters of the strings, and for each the number of its string."""
    joined = pc.binary_join(
        pa.ListArray.from_arrays([0, len(strings)], strings.cast(pa.string())), ""
    )
    owners = np.repeat(np.arange(len(strings)), pc.utf8_length(strings).to_numpy())
    return np.frombuffer(joined[0].as_py().encode("utf-32-le"), "<U1"), owners


def mix64(values: np.ndarray) -> np.ndarray:
    """Scatter integers over 64 bits, one to one, with the finalizer of SplitMix64."""
    mixed = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= factor
    return mixed ^ (mixed >> 31)


def start_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of several stretches begins if they are laid end to end."""
    return np.cumsum(lengths) - lengths


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The integers of several ranges, one range after the other."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - start_offsets(lengths), lengths
    )


def runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of each stretch over which no key changes."""
    opens = np.zeros(len(keys[0]), bool)
    opens[:1] = True
    for key in keys:
        opens[1:] |= key[1:] != key[:-1]
    starts = np.flatnonzero(opens)
    return starts, np.diff(starts, append=len(opens))


def find_true_spans(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and exclusive stop of each stretch of true flags."""
    edges = np.flatnonzero(np.diff(flags, prepend=False, append=False))
    return edges[::2], edges[1::2]


def spans_to_mask(size: int, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Which of ``size`` places lie in any of the spans."""
    depth = np.bincount(starts, minlength=size + 1) - np.bincount(
        stops, minlength=size + 1
    )
    return np.cumsum(depth[:size]) > 0


def find_duplicate_indices(keys: np.ndarray) -> np.ndarray:
    """The places of the keys that occur more than once."""
    order = np.argsort(keys)
    _, lengths = runs(keys[order])
    return order[np.repeat(lengths > 1, lengths)]


def _drop_empty_tokens(lists: pa.ListArray) -> TokenizedTexts:
    encoded = lists.flatten().dictionary_encode()
    counts = lists.value_lengths().to_numpy()
    owners = np.repeat(np.arange(len(lists)), counts)
    pieces = TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy(), owners, counts
    )
    return pieces.where(pc.binary_length(pieces.vocabulary).to_numpy() > 0)
