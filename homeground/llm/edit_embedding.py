"""Sample the random-walk (CGK) embedding of texts (Chakraborty, Goldenberg and Koucký, 2016).

At each step a walk emits its current character and advances if the random bit for that step and character
is set. All texts use the same bits, so walks over two texts misaligned by an edit drift randomly until they
resynchronize, and match from then on. This maps edit distance to Hamming distance.

The embedding is never materialized. Each sample is a size-one reservoir updated on a shared random schedule,
so it is uniform over the whole walk, and walks of similar length are sampled at the same steps. A sample
hashes a short character n-gram, because single characters of unrelated texts match too often.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np

from homeground.kernels.arrays import offsets
from homeground.llm.words import splitmix64_finalize

NUM_WALKS = 4
SAMPLES_PER_WALK = 32
STEPS_PER_BLOCK = 256
CONTEXT_LENGTH = 4
# One vectorized NumPy step costs about as much as advancing this many texts in a Python loop.
VECTORIZATION_THRESHOLD = 24

_END_SYMBOL = 255
_WALK_BITS = (1 << np.arange(NUM_WALKS, dtype=np.uint8))[:, None]


def symbols_of(text: str) -> bytes:
    """Encode each code point as one byte, keeping ASCII unchanged and mapping the rest to 128-254."""
    if text.isascii():
        return text.encode()
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    symbols = code_points.astype(np.uint8)
    non_ascii = np.flatnonzero(code_points > 127)
    symbols[non_ascii] = 128 + code_points[non_ascii] % 127
    return symbols.tobytes()


def sample_walks(texts: Sequence[bytes]) -> np.ndarray:
    """Sample the random walks of a batch of texts encoded with `symbols_of`.

    Returns one row per text with one byte per sample, ordered by walk. All texts advance in lockstep.
    """
    buffer = np.frombuffer(
        bytes([_END_SYMBOL] * CONTEXT_LENGTH).join([*texts, b"", b""]), np.uint8
    )
    contexts = np.ndarray(
        len(buffer) - CONTEXT_LENGTH + 1, f"<u{CONTEXT_LENGTH}", buffer, strides=(1,)
    )
    starts = offsets([len(text) + CONTEXT_LENGTH for text in texts])[:-1]
    result = np.zeros((len(texts), NUM_WALKS * SAMPLES_PER_WALK), np.uint8)
    active = np.arange(len(texts))
    positions = np.tile(starts, (NUM_WALKS, 1))
    reservoirs = result.T.copy()
    first_step = 0
    next_update = np.zeros(len(reservoirs), np.int64)
    while len(active):
        bits = _random_bits(first_step)
        updates = _schedule_reservoir_updates(next_update, first_step + STEPS_PER_BLOCK)
        for step, stop in pairwise(
            sorted({first_step, *updates, first_step + STEPS_PER_BLOCK})
        ):
            if step in updates:
                sample_ids, salts = updates[step]
                cursors = positions[sample_ids // SAMPLES_PER_WALK]
                hashes = splitmix64_finalize(contexts[cursors] + salts[:, None]).astype(
                    np.uint8
                )
                reservoirs[sample_ids] = np.where(
                    buffer.take(cursors) == _END_SYMBOL, reservoirs[sample_ids], hashes
                )
            _advance_walks(
                positions, buffer, bits[step - first_step : stop - first_step]
            )
        first_step += STEPS_PER_BLOCK
        if (done := (buffer.take(positions) == _END_SYMBOL).all(axis=0)).any():
            result[active[done]] = reservoirs[:, done].T
            active = active[~done]
            positions = positions.compress(~done, 1)
            reservoirs = reservoirs.compress(~done, 1)
    return result


def _advance_walks(positions: np.ndarray, buffer: np.ndarray, bits: np.ndarray) -> None:
    """Update `positions` in place, taking one step per row of `bits`.

    Falls back to a Python loop when few texts are active, such as the longest ones at the end of a batch.
    """
    if positions.shape[1] > VECTORIZATION_THRESHOLD:
        for step_bits in bits:
            positions += (step_bits.take(buffer.take(positions)) & _WALK_BITS) > 0
        return
    symbols = buffer.data
    for walk, cursors in enumerate(positions):
        steps = (bits >> walk & 1).view("V256").ravel().tolist()
        for text_idx, cursor in enumerate(cursors.tolist()):
            for step_bits in steps:
                cursor += step_bits[symbols[cursor]]
            cursors[text_idx] = cursor


def _random_bits(first_step: int) -> np.ndarray:
    """Generate one byte per (step, symbol) for a block of steps. Bit w is set if walk w advances."""
    counters = np.arange(
        first_step * 32, (first_step + STEPS_PER_BLOCK) * 32, dtype=np.uint64
    )
    bits = (
        splitmix64_finalize(~counters)
        .astype("<u8")
        .view(np.uint8)
        .reshape(STEPS_PER_BLOCK, 256)
    )
    bits[:, _END_SYMBOL] = 0
    return bits


def _schedule_reservoir_updates(
    next_update: np.ndarray, end_step: int
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Map each update step before `end_step` to the samples to replace and a random salt for each.

    Advances `next_update` past these steps in place. A sample is replaced at step s with probability
    1 / (s + 1). The salt prevents equal characters emitted at different steps from counting as a match.
    """
    updates = {}
    while (step := int(next_update.min())) < end_step:
        sample_ids = np.flatnonzero(next_update == step)
        draws = splitmix64_finalize(
            splitmix64_finalize((sample_ids + 1).astype(np.uint64)) + np.uint64(step)
        )
        updates[step] = sample_ids, draws
        next_update[sample_ids] = (step + 1) * 2.0**30 / ((draws >> 34) + 1)
    return updates
