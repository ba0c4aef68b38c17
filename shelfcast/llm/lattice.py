"""Subword segmentation lattice for a vocabulary, with the forward-backward algorithm over its paths."""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from sentencepiece import SentencePieceProcessor

from shelfcast.llm.arrays import run_start_mask, concat_ranges
from shelfcast.llm.texts import Texts

# Start-of-word and end-of-text markers. Neither can occur inside a word.
WORD_START, TEXT_END = b" ", b"\n"
# Offset in the Zipf-Mandelbrot law used to convert ranks to probabilities.
_RANK_OFFSET = 10


def read_vocabulary(path: str) -> dict[bytes, float]:
    """Load a SentencePiece model and return the probability of each piece.

    Unigram model scores are log-probabilities. BPE model scores are ranks, and are converted to
    probabilities with Zipf's law. Single bytes missing from the vocabulary get the probability
    of the rarest piece.
    """
    model = SentencePieceProcessor(model_file=path)
    pieces = []
    scores = []
    for piece_id in range(model.get_piece_size()):
        if not (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_byte(piece_id)
        ):
            pieces.append(model.id_to_piece(piece_id).replace("▁", " ").encode())
            scores.append(model.get_score(piece_id))
    ranks = np.argsort(np.argsort(np.negative(scores), kind="stable"))
    weights = (
        1 / (ranks + _RANK_OFFSET)
        if all(map(float.is_integer, scores))
        else np.exp(scores)
    )
    vocabulary = {bytes([byte]): weights.min() for byte in range(256)} | dict(
        zip(pieces, weights)
    )
    total = sum(vocabulary.values())
    return {piece: float(weight / total) for piece, weight in vocabulary.items()}


@dataclass(frozen=True)
class Trie:
    """Byte-level trie of vocabulary pieces. State 0 is the root, and transition `steps[n]` leads to state `n + 1`."""

    steps: np.ndarray
    piece_of_state: np.ndarray

    @classmethod
    def of(cls, vocabulary: Mapping[bytes, float]) -> "Trie":
        prefixes = {
            piece[:length] for piece in vocabulary for length in range(len(piece) + 1)
        }
        states = {
            prefix: state
            for state, prefix in enumerate(
                sorted(prefixes, key=lambda text: (len(text), text))
            )
        }
        piece_of_state = np.full(len(states), -1, np.int32)
        piece_of_state[[states[piece] for piece in vocabulary]] = np.arange(
            len(vocabulary)
        )
        return cls(
            np.array(
                [states[prefix[:-1]] << 8 | prefix[-1] for prefix in states if prefix]
            ),
            piece_of_state,
        )


class Lattice:
    """Segmentation lattice for a batch of words. Each occurrence of a piece is an arc from its start to its end."""

    def __init__(self, spellings: Texts, trie: Trie) -> None:
        self._firsts = spellings.starts
        self._lasts = spellings.starts + spellings.sizes
        self._done = concat_ranges(0, spellings.sizes + 1)
        self._left = np.repeat(spellings.sizes, spellings.sizes + 1) - self._done
        starts = np.flatnonzero(self._left)
        arcs = []
        length = 0
        states = np.zeros(len(starts), np.int64)
        while len(starts):
            transitions = states << 8 | spellings.data[starts + length]
            length = length + 1
            indices = np.searchsorted(trie.steps, transitions)
            in_trie = trie.steps.take(indices, mode="clip") == transitions
            starts = starts[in_trie]
            states = indices[in_trie] + 1
            is_piece = trie.piece_of_state[states] >= 0
            arcs.append(
                (
                    starts[is_piece],
                    starts[is_piece] + length,
                    trie.piece_of_state[states[is_piece]],
                )
            )
            can_extend = self._left[starts] > length
            starts = starts[can_extend]
            states = states[can_extend]
        self._starts, self._ends, self._pieces = map(np.concatenate, zip(*arcs))

    def log_probabilities(self, scores: np.ndarray) -> np.ndarray:
        """Return each word's log-probability, marginalized over segmentations. `scores` are piece log-probabilities."""
        return self._log_sums(self._starts, self._ends, self._done, scores)[self._lasts]

    def expected_counts(
        self, scores: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece, weighting each word by its frequency in `word_counts`."""
        forward = self._log_sums(self._starts, self._ends, self._done, scores)
        backward = self._log_sums(self._ends, self._starts, self._left, scores)
        log_weights = np.repeat(
            np.log(word_counts) - forward[self._lasts], self._lasts - self._firsts + 1
        )
        arc_counts = np.exp(
            (log_weights + forward)[self._starts]
            + scores[self._pieces]
            + backward[self._ends]
        )
        return np.bincount(self._pieces, arc_counts, len(scores))

    def _log_sums(
        self,
        sources: np.ndarray,
        targets: np.ndarray,
        depths: np.ndarray,
        scores: np.ndarray,
    ) -> np.ndarray:
        """Run the forward or backward pass in log space, vectorized over all words' positions at the same depth."""
        arc_depths = depths.astype(np.min_scalar_type(depths.max()))[targets]
        order = np.argsort(arc_depths, kind="stable")
        sources = sources[order]
        targets = targets[order]
        arc_scores = scores[self._pieces[order]]
        log_sums = np.where(depths == 0, 0, -np.inf)
        start = 0
        for end in [
            *np.flatnonzero(run_start_mask(arc_depths[order]))[1:].tolist(),
            len(order),
        ]:
            np.logaddexp.at(
                log_sums,
                targets[start:end],
                log_sums[sources[start:end]] + arc_scores[start:end],
            )
            start = end
        return log_sums
