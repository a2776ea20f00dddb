"""Locality-sensitive hashing (LSH) of word windows under edit distance, using the CGK embedding and bit sampling.

The embedding (Chakraborty, Goldenberg and Koucky, 2016) is a random walk over a window. Each step emits the word at
the pointer, and a random bit that depends only on the step and that word decides whether the pointer advances. After
an edit, two walks diverge until they randomly resynchronize, which maps edit distance to Hamming distance. An LSH key
hashes a few sampled positions of a walk, as in Zhang and Zhang, "EmbedJoin" (2017).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from martloom.llm.binomial import clopper_pearson_upper_bound
from martloom.llm.texts import distinct, positions_within_runs, splitmix64

# Reserved word IDs for out-of-vocabulary words (absent from all items) and for padding past the end of a window.
FOREIGN, PADDING = 0, -1

KEYS_PER_WALK, PLACES_PER_KEY = 16, 5
MAX_WALKS = 128

_TRIALS = 1500
_KEYS_PER_BATCH = 2**17


@dataclass(frozen=True)
class CGKEmbeddings:
    """Independent CGK embeddings for fixed-width windows.

    ``coins`` holds a random hash multiplier per step and walk; ``places`` holds the positions sampled for each key.
    """

    coins: np.ndarray
    places: np.ndarray
    weights: np.ndarray

    @classmethod
    def draw(cls, width: int, rng: np.random.Generator) -> CGKEmbeddings:
        """Generate random embeddings for windows of ``width`` words.

        A walk averages two steps per word, so positions past ``2 * width`` are nearly all padding and are not sampled.
        A key's positions are kept two steps apart so that it rarely consists of just one or two common words.
        """
        shape = (PLACES_PER_KEY, MAX_WALKS, KEYS_PER_WALK)
        multipliers = rng.integers(
            2**32, size=(2 * width, MAX_WALKS), dtype=np.uint32
        ) | np.uint32(1)
        offsets = np.arange(PLACES_PER_KEY)[:, None, None] * min(
            width // PLACES_PER_KEY, 2
        )
        positions = (
            np.sort(rng.integers(2 * width - offsets.max(), size=shape), axis=0)
            + offsets
        )
        return cls(
            multipliers, positions, rng.integers(2**64, size=shape, dtype=np.uint64)
        )

    def only(self, walk_slice: slice) -> CGKEmbeddings:
        """Return the embeddings for a slice of the walks."""
        return CGKEmbeddings(
            self.coins[:, walk_slice],
            self.places[:, walk_slice],
            self.weights[:, walk_slice],
        )

    def embed(self, windows: np.ndarray) -> np.ndarray:
        """Embed each row of word IDs, returning the emitted word hashes with shape ``(steps, walks, windows)``."""
        num_windows, width = windows.shape
        num_steps, num_walks = self.coins.shape
        padded = np.pad(
            windows, ((0, 0), (0, num_steps - width)), constant_values=PADDING
        )
        word_hashes = splitmix64(padded.astype(np.uint64)).astype(np.uint32).ravel()
        pointers = np.tile(np.arange(num_windows) * num_steps, (num_walks, 1))
        embedded = np.empty((num_steps, num_walks, num_windows), np.uint32)
        for step, multipliers in enumerate(self.coins):
            word_hashes.take(pointers, out=embedded[step], mode="clip")
            pointers += (embedded[step] * multipliers[:, None]) >> np.uint32(31)
        return embedded

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """Compute all LSH keys, with one column per window."""
        embedded = self.embed(windows)
        walk_ids = np.arange(self.coins.shape[1])[:, None]
        keys = sum(
            embedded[pos, walk_ids] * weights[..., None]
            for pos, weights in zip(self.places, self.weights)
        )
        return keys.reshape(-1, len(windows))


@dataclass(frozen=True)
class WindowIndex:
    """An LSH index over items of similar length, stored as sorted keys and their corresponding item IDs."""

    width: int
    edits: int
    recall: float
    walks: CGKEmbeddings
    keys: np.ndarray
    items: np.ndarray
    occupied: np.ndarray

    @classmethod
    def build(
        cls,
        items: dict[int, tuple[np.ndarray, int]],
        target_recall: float,
        rng: np.random.Generator,
    ) -> WindowIndex:
        """Index a mapping of item ID to ``(words, max_edits)``, using enough walks to reach ``target_recall``.

        The embedding's worst-case bound is far too loose for sizing the index. Instead, sampled items receive their
        maximum number of random edits, and walks are added until the 95% lower confidence bound on recall reaches
        the target.
        """
        width = min(len(words) for words, _ in items.values())
        entries = list(items.values())
        originals = np.stack([words[:width] for words, _ in entries])
        trial_indices = rng.integers(len(entries), size=_TRIALS)
        edited = np.stack(
            [
                _apply_random_edits(*entries[index], rng)[:width]
                for index in trial_indices
            ]
        )
        walks, num_walks, recall_bound = CGKEmbeddings.draw(width, rng), 0, 0.0
        while (
            recall_bound < target_recall
            and len(trial_indices)
            and num_walks < MAX_WALKS
        ):
            walk = walks.only(slice(num_walks, num_walks + 1))
            num_walks = num_walks + 1
            is_missed = (walk.keys(originals[trial_indices]) != walk.keys(edited)).all(
                axis=0
            )
            trial_indices, edited = trial_indices[is_missed], edited[is_missed]
            recall_bound = 1 - clopper_pearson_upper_bound(
                len(trial_indices), _TRIALS, 0.05
            )

        walks = walks.only(slice(num_walks))
        keys = np.concatenate(
            [walks.keys(batch) for batch in _split_into_batches(originals, walks)],
            axis=1,
        ).ravel()
        order = np.argsort(keys)
        occupied = np.zeros(2 ** (len(keys).bit_length() + 3), bool)
        occupied[_hash_slots(keys, occupied)] = True
        item_ids = np.array(list(items), np.int32)[order % len(entries)]
        return cls(
            width,
            max(edits for _, edits in entries),
            recall_bound,
            walks,
            keys[order],
            item_ids,
            occupied,
        )

    def candidates(
        self, words: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the item IDs and window starts of all distinct item-window pairs that share an LSH key.

        ``ends`` gives the exclusive end offset of the text containing each window.
        """
        pair_batches = [np.zeros(0, np.int64)]
        for batch in _split_into_batches(np.arange(len(starts)), self.walks):
            positions = starts[batch, None] + np.arange(self.width)
            windows = np.where(
                positions < ends[batch, None],
                words.take(positions, mode="clip"),
                FOREIGN,
            )
            keys = self.walks.keys(windows).ravel()
            slot_hits = np.flatnonzero(
                self.occupied.take(_hash_slots(keys, self.occupied))
            )
            left, right = (
                np.searchsorted(self.keys, keys[slot_hits], side)
                for side in ("left", "right")
            )
            item_ids = self.items[
                np.repeat(left, right - left) + positions_within_runs(right - left)
            ].astype(np.int64)
            pair_batches.append(
                distinct(
                    item_ids << 32
                    | np.repeat(starts[batch][slot_hits % len(batch)], right - left)
                )
            )
        pairs = distinct(np.concatenate(pair_batches))
        return pairs >> 32, pairs & 0xFFFFFFFF


def _split_into_batches(rows: np.ndarray, walks: CGKEmbeddings) -> list[np.ndarray]:
    """Split rows into batches small enough for their embeddings to fit in the CPU cache."""
    batch_size = max(
        _KEYS_PER_BATCH // (walks.places[0].size + walks.coins.size // 8), 1
    )
    return [
        rows[start : start + batch_size] for start in range(0, len(rows), batch_size)
    ]


def _hash_slots(keys: np.ndarray, table: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(65 - len(table).bit_length())).view(np.int64)


def _apply_random_edits(
    words: np.ndarray, num_edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Apply random substitutions, insertions and deletions, then pad with ``FOREIGN`` to simulate trailing text."""
    edited = words.tolist()
    for relative_position, edit_type in zip(
        rng.random(num_edits), rng.integers(3, size=num_edits)
    ):
        index = int(relative_position * len(edited))
        edited[index : index + 1] = ([FOREIGN], [FOREIGN, edited[index]], [])[edit_type]
    return np.array(edited + [FOREIGN] * num_edits)
