"""Locality-sensitive hashing for edit distance (Chakraborty, Goldenberg and Koucký, 2016).

The CGK embedding is a random walk over a sequence: each step emits the symbol at the pointer, and
a random bit derived from the step and that symbol decides whether the pointer advances. Two walks
with the same randomness diverge at an edit and tend to realign after it, so a small edit distance
maps to a small Hamming distance. Each LSH key samples a few positions of the embedding, and
similar sequences collide on at least one of many such keys with high probability.
"""

import math

import numpy as np

from cardsieve.llm.words import combine_hashes

PADDING = 0

_KEYS_PER_WALK = 4
_PLACES_PER_KEY = 4
_TRIALS = 400
_SYMBOLS_PER_BATCH = 1 << 20


class WalkHasher:
    """Computes LSH keys for fixed-length sequences. Adding walks leaves earlier ones unchanged."""

    def __init__(self, length: int, walk_ids: range, seed: int):
        # The pointer advances every other step on average, so later steps would read only padding.
        num_steps = 2 * length
        rngs = [np.random.default_rng([seed, length, walk_id]) for walk_id in walk_ids]
        self._coins = np.array([_random_symbols(rng, num_steps) | 1 for rng in rngs]).T
        shape = _KEYS_PER_WALK, _PLACES_PER_KEY
        self._places = np.array([rng.integers(num_steps, size=shape) for rng in rngs])
        self.keys_per_row = len(walk_ids) * _KEYS_PER_WALK
        self.rows_at_once = max(1, _SYMBOLS_PER_BATCH // self._coins.size)

    @classmethod
    def for_recall(
        cls, length: int, num_edits: int, recall: float, seed: int
    ) -> "WalkHasher":
        """Build a hasher with enough walks to reach ``recall`` on copies with ``num_edits`` edits.

        Walks are added until the recall measured on randomly edited sequences meets the target
        plus one standard error. An unedited copy shares every key.
        """
        rng = np.random.default_rng([seed, length])
        originals = _random_symbols(rng, (_TRIALS, length))
        copies = apply_random_edits(originals, num_edits, rng)
        min_recall = min(1.0, recall + math.sqrt(recall * (1 - recall) / _TRIALS))
        num_walks = 0
        while not num_walks or len(originals) > (1 - min_recall) * _TRIALS:
            new_walk_ids = range(num_walks, num_walks + 1 + num_walks // 4)
            hasher = cls(length, new_walk_ids, seed)
            num_walks = new_walk_ids.stop
            missed = (hasher.keys(originals) != hasher.keys(copies)).all(axis=1)
            originals = originals[missed]
            copies = copies[missed]
        return cls(length, range(num_walks), seed)

    def embed(self, rows: np.ndarray) -> np.ndarray:
        """Return the CGK embeddings as an array of shape (steps, walks, rows)."""
        symbols = np.pad(rows, [(0, 0), (0, 1)], constant_values=PADDING).ravel()
        pointers = np.tile(
            np.arange(len(rows)) * (rows.shape[1] + 1), (self._coins.shape[1], 1)
        )
        embedded = np.empty((len(self._coins), *pointers.shape), np.int64)
        for step_symbols, multipliers in zip(embedded, self._coins):
            symbols.take(pointers, out=step_symbols, mode="clip")
            # With an odd multiplier the product's sign is an unbiased bit. Padding never advances.
            pointers += step_symbols * multipliers[:, None] < 0
        return embedded

    def keys(self, rows: np.ndarray) -> np.ndarray:
        """Return the LSH keys of each row, salted by walk, sample and sequence length."""
        key_batches = []
        walk_indices = np.arange(len(self._places))[:, None]
        salts = self._coins[0][:, None, None] + np.arange(_KEYS_PER_WALK)[:, None]
        for start in range(0, len(rows), self.rows_at_once):
            embedded = self.embed(rows[start : start + self.rows_at_once])
            keys = salts
            for positions in np.moveaxis(self._places, 2, 0):
                keys = combine_hashes(keys, embedded[positions, walk_indices])
            key_batches.append(keys.reshape(self.keys_per_row, -1).T)
        return np.concatenate(key_batches)


def apply_random_edits(
    rows: np.ndarray, num_edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Randomly insert, substitute or delete symbols, then trim or pad to the original length."""
    num_rows, length = rows.shape
    edited = np.hstack([rows, _random_symbols(rng, (num_rows, num_edits + 1))])
    positions = np.arange(edited.shape[1])
    for _ in range(num_edits):
        edit_pos = rng.integers(length, size=(num_rows, 1))
        shift = rng.integers(-1, 2, (num_rows, 1))
        shifted = np.take_along_axis(
            edited,
            (positions + shift * (positions >= edit_pos)) % len(positions),
            axis=1,
        )
        edited = np.where(
            (positions == edit_pos) & (shift < 1),
            _random_symbols(rng, (num_rows, 1)),
            shifted,
        )
    return edited[:, :length]


def find_closest_passage(pattern: np.ndarray, text: np.ndarray) -> tuple[int, int, int]:
    """Return the edit distance, start and end of the passage of ``text`` closest to ``pattern``.

    Ties are broken by earliest start, then by shortest length.
    """
    # Each cell packs distance * edit_cost + start, so one minimum compares distance, then start.
    edit_cost = len(text) + 1
    insertion_costs = np.arange(edit_cost) * edit_cost
    row = np.arange(edit_cost)
    for symbol in pattern:
        next_row = row + edit_cost
        next_row[1:] = np.minimum(next_row[1:], row[:-1] + edit_cost * (text != symbol))
        row = np.minimum.accumulate(next_row - insertion_costs) + insertion_costs
    end = int(row.argmin())
    return *divmod(int(row[end]), edit_cost), end


def _random_symbols(
    rng: np.random.Generator, shape: int | tuple[int, int]
) -> np.ndarray:
    return rng.integers(-(2**63), 2**63, shape)
