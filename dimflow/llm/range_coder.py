"""An adaptive range coder for token ids, driven by a mix of order-0, -1 and -2 predictions.

- Order 0 is the frequency of each id so far.
- Orders 1 and 2 each predict the id that has most often followed the last one or two ids, by
  running majority vote, with a confidence from 0 to 3.
- An id's probability is the weighted sum of the three. Each mixer context (a combination of
  confidences and agreement) has its own weights, learned from each order's past contributions.

The model is not serialized: the decoder learns it as the encoder did, and both reset on every
call. To vectorise the coding, the ids are split into lanes that advance in lockstep. Each lane has
its own 64-bit interval, and all share the model. All arithmetic is exact, so decoding is
deterministic across machines.
"""

from __future__ import annotations

import math
import struct
from functools import cached_property

import numpy as np

MAX_ID = (1 << 19) - 1

_HEADER_FORMAT = "<QII"  # id count, lane count, alphabet size
_FREQUENCY_BITS = 20
_WEIGHT_BITS = 8
_TOTAL_BITS = _FREQUENCY_BITS + _WEIGHT_BITS
_CONTEXT_BITS = 18
_WORD_BITS = 32
_N_MIXER_CONTEXTS = 32
_WEIGHT_UPDATE_INTERVAL = 16


def compress(ids: np.ndarray) -> bytes:
    """Encode ids from 0 to ``MAX_ID`` as a header, per-lane word counts, and the encoded words."""
    alphabet_size = int(ids.max(initial=0)) + 1
    if alphabet_size > MAX_ID + 1 or ids.min(initial=0) < 0:
        raise ValueError(f"ids must lie between 0 and {MAX_ID}")
    n_lanes = max(1, min(2 * math.isqrt(len(ids)), len(ids) // 128))
    n_steps = -(-len(ids) // n_lanes)
    steps = np.pad(ids, (0, n_lanes * n_steps - len(ids))).reshape(n_lanes, n_steps).T
    model = _Mixer(alphabet_size, n_lanes)
    encoder = _Encoder(n_lanes, n_steps)
    for step in np.ascontiguousarray(steps, np.int32):
        encoder.narrow(*model.advance(step))
    n_words, words = encoder.finish()
    header = struct.pack(_HEADER_FORMAT, len(ids), n_lanes, alphabet_size)
    return header + n_words.astype("<u2").tobytes() + words.astype("<u4").tobytes()


def decompress(encoded: bytes) -> np.ndarray:
    """Decode the output of :func:`compress` into little-endian unsigned 32-bit ids."""
    n_ids, n_lanes, alphabet_size = struct.unpack_from(_HEADER_FORMAT, encoded)
    n_words = np.frombuffer(encoded, "<u2", n_lanes, struct.calcsize(_HEADER_FORMAT))
    words = np.frombuffer(
        encoded, "<u4", offset=struct.calcsize(_HEADER_FORMAT) + n_words.nbytes
    )
    model = _Mixer(alphabet_size, n_lanes)
    decoder = _Decoder(n_words, words)
    steps = np.empty((-(-n_ids // n_lanes), n_lanes), np.int32)
    for step in steps:
        step[:] = model.id_at(decoder.point())
        decoder.narrow(*model.advance(step))
    return np.ascontiguousarray(steps.T, "<u4").ravel()[:n_ids]


class _FrequencyTable:
    """Counts normalized to a fixed total, with a minimum frequency of 1 per id."""

    def __init__(self, counts: np.ndarray):
        smoothed = 16 * counts + 1
        sizes = 1 + smoothed * ((1 << _FREQUENCY_BITS) - len(counts)) // smoothed.sum()
        sizes[sizes.argmax()] += (1 << _FREQUENCY_BITS) - sizes.sum()
        self.sizes = sizes.astype(np.int32)
        self.starts = (np.cumsum(sizes) - sizes).astype(np.int32)

    @cached_property
    def ids(self) -> np.ndarray:
        """Lookup table from cumulative frequency to id."""
        n_symbols = len(self.sizes)
        return np.repeat(
            np.arange(n_symbols, dtype=np.min_scalar_type(n_symbols)), self.sizes
        )


class _Mixer:
    """Context-mixing model that divides ``2 ** _TOTAL_BITS`` among each lane's possible next ids.

    Prediction arrays have one row for order 1 and one for order 2. Conditions are 32-bit masks of
    all ones or all zeros, because arithmetic on booleans would require a cast on every use.
    """

    def __init__(self, alphabet_size: int, n_lanes: int):
        self._counts = np.zeros(alphabet_size, np.int64)
        self._uncounted = []
        self._order0 = _FrequencyTable(self._counts)
        # One entry per context, order 1 followed by order 2: 4 * predicted id + confidence.
        self._successors = np.zeros(alphabet_size + (1 << _CONTEXT_BITS), np.int32)
        self._credit = np.full((3, _N_MIXER_CONTEXTS), 1 << _WEIGHT_BITS)
        self._previous = np.zeros(n_lanes, np.int32)
        self._n_steps = 0
        self._set_weights()
        self._predict(self._previous)

    def id_at(self, cum_freqs: np.ndarray) -> np.ndarray:
        """Map cumulative frequencies to ids via order 0, after subtracting the prediction mass."""
        predictions, masses = self._guesses, self._masses
        starts = self._scale * self._order0.starts.take(predictions)
        starts += masses[::-1] & predictions[::-1] - predictions >> 31
        mass_below = cum_freqs - starts
        mass_below = np.minimum(mass_below & ~(mass_below >> 31), masses)
        order0_cum_freqs = (cum_freqs - mass_below[0] - mass_below[1]) / self._scale
        return self._order0.ids.take(order0_cum_freqs.astype(np.intp))

    def advance(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each id's interval start and size, update the model, and predict the next ids.

        An id's interval size is its scaled frequency plus the mass of any matching prediction.
        """
        indices = ids.astype(np.intp)
        errors = self._guesses - ids
        miss_mask = (errors | -errors) >> 31
        mass_below = self._masses & errors >> 31
        hit_mass = self._masses & ~miss_mask
        start = (
            self._scale * self._order0.starts.take(indices)
            + mass_below[0]
            + mass_below[1]
        )
        size = (
            self._scale * self._order0.sizes.take(indices) + hit_mass[0] + hit_mass[1]
        )

        confidence = self._leads + (miss_mask | 1)
        replace_mask = confidence >> 31
        confidence -= confidence >> 2  # Clamp to [0, 3]
        self._successors[self._contexts] = (
            self._guesses - (errors & replace_mask) << 2 | confidence
        )
        self._n_steps += 1
        if (
            self._n_steps < _WEIGHT_UPDATE_INTERVAL
            or self._n_steps % _WEIGHT_UPDATE_INTERVAL == 0
        ):
            self._reweigh(hit_mass, size)
        self._uncounted.append(ids)
        if 3 * len(self._uncounted) >= self._n_steps:
            self._counts += np.bincount(
                np.ravel(self._uncounted), minlength=len(self._counts)
            )
            self._order0, self._uncounted = _FrequencyTable(self._counts), []
        self._predict(ids)
        return start, size

    def _predict(self, ids: np.ndarray) -> None:
        pair_hash = self._previous.view(np.uint32) * np.uint32(0x85EBCA6B) + ids.view(
            np.uint32
        )
        slot = (pair_hash * np.uint32(0x9E3779B1) >> 32 - _CONTEXT_BITS) + len(
            self._counts
        )
        self._previous, self._contexts = ids, np.array([ids, slot], np.intp)
        entries = self._successors.take(self._contexts)
        self._guesses, self._leads = entries >> 2, entries & 3
        agree = (self._guesses[0] ^ self._guesses[1]) - 1 >> 31 & 1
        self._situations = (self._leads[0] << 3 | self._leads[1] << 1 | agree).astype(
            np.intp
        )
        self._masses = self._mass_table.take(self._situations, axis=1)
        self._scale = (1 << _TOTAL_BITS) - self._masses[0] - self._masses[
            1
        ] >> _FREQUENCY_BITS

    def _reweigh(self, hit_mass: np.ndarray, sizes: np.ndarray) -> None:
        """Update the weights from each order's contribution to the observed ids' probability."""
        self._credit -= self._credit >> 3
        for credit, mass in zip(
            self._credit, [sizes - hit_mass.sum(axis=0), *hit_mass]
        ):
            np.add.at(
                credit,
                self._situations,
                (mass.astype(np.int64) << _WEIGHT_BITS) // sizes,
            )
        self._set_weights()

    def _set_weights(self) -> None:
        weight_budget = (1 << _WEIGHT_BITS) - 3
        weights = 1 + weight_budget * self._credit[1:] // self._credit.sum(axis=0)
        # Predictions agree in odd-numbered mixer contexts. Merge them so masses never overlap.
        weights[0, 1::2] += weights[1, 1::2]
        weights[1, 1::2] = 0
        self._mass_table = (weights << _FREQUENCY_BITS).astype(np.int32)


class _Encoder:
    """Range encoder with one interval per lane. Emits a word when an interval gets too narrow."""

    def __init__(self, n_lanes: int, n_steps: int):
        self._low = np.zeros(n_lanes, np.uint64)
        self._width = np.full(n_lanes, ~np.uint64(0))
        self._words = np.zeros((n_steps + 2) * n_lanes, np.uint32)
        self._next_word = np.arange(n_lanes)
        self._n_lanes = n_lanes

    def narrow(self, start: np.ndarray, size: np.ndarray) -> None:
        unit = self._width >> _TOTAL_BITS
        increment = unit * start.view(np.uint32)
        self._low += increment
        self._width = unit * size.view(np.uint32)
        carries = self._next_word.compress(self._low < increment)
        while len(carries):
            carries -= self._n_lanes
            self._words[carries] += 1
            carries = carries.compress(self._words[carries] == 0)
        self._write(np.flatnonzero(self._width < 1 << _WORD_BITS))

    def finish(self) -> tuple[np.ndarray, np.ndarray]:
        """Flush the encoder and return per-lane word counts and the words in lane order."""
        for _ in range(2):
            self._write(np.arange(self._n_lanes))
        n_words = self._next_word // self._n_lanes
        by_lane = self._words.reshape(-1, self._n_lanes).T
        return n_words, by_lane[np.arange(by_lane.shape[1]) < n_words[:, None]]

    def _write(self, lanes: np.ndarray) -> None:
        low = self._low[lanes]
        positions = self._next_word[lanes]
        self._words[positions] = (low >> _WORD_BITS).astype(np.uint32)
        self._next_word[lanes] = positions + self._n_lanes
        self._low[lanes] = low << _WORD_BITS
        self._width[lanes] <<= _WORD_BITS


class _Decoder:
    """Range decoder that mirrors the encoder's intervals, tracking the code's offset in each."""

    def __init__(self, n_words: np.ndarray, words: np.ndarray):
        lane_starts = np.cumsum(n_words, dtype=np.int64) - n_words
        self._words = words.astype(np.uint32)
        self._next_word = lane_starts + 2
        self._code = (
            words[lane_starts].astype(np.uint64) << _WORD_BITS | words[lane_starts + 1]
        )
        self._width = np.full(len(lane_starts), ~np.uint64(0))

    def point(self) -> np.ndarray:
        return (self._code // (self._width >> _TOTAL_BITS)).astype(np.int32)

    def narrow(self, start: np.ndarray, size: np.ndarray) -> None:
        unit = self._width >> _TOTAL_BITS
        self._code -= unit * start.view(np.uint32)
        self._width = unit * size.view(np.uint32)
        lanes = np.flatnonzero(self._width < 1 << _WORD_BITS)
        positions = self._next_word[lanes]
        self._code[lanes] = self._code[lanes] << _WORD_BITS | self._words[positions]
        self._next_word[lanes] = positions + 1
        self._width[lanes] <<= _WORD_BITS
