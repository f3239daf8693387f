"""A blocked Bloom filter: all bits of a key lie in one 64-bit word, so a probe is one read."""

import numpy as np

from tillwake.llm.arrays import scale_to_range

# With five hashes per key, this gives a false positive rate of about 1%.
BITS_PER_KEY = 12
_NUM_HASHES = 5


def create_filter(capacity: int, bits_per_key: int = BITS_PER_KEY) -> np.ndarray:
    """Allocate an empty filter sized for ``capacity`` keys."""
    return np.zeros(capacity * bits_per_key // 64 + 1, np.uint64)


def insert(blocks: np.ndarray, keys: np.ndarray) -> None:
    """Add well-mixed 64-bit ``keys`` to the filter."""
    np.bitwise_or.at(blocks, scale_to_range(keys, len(blocks)), key_bitmasks(keys))


def might_contain(blocks: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Test each key for membership. False positives are possible; false negatives are not."""
    return matches(blocks[scale_to_range(keys, len(blocks))], keys)


def matches(key_blocks: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Check whether each key's bits are all set in its corresponding block."""
    masks = key_bitmasks(keys)
    return key_blocks & masks == masks


def key_bitmasks(keys: np.ndarray) -> np.ndarray:
    """Compute each key's bitmask from its low 32 bits. The high 32 bits select the block."""
    masks = np.zeros(len(keys), np.uint64)
    for index in range(_NUM_HASHES):
        masks |= np.uint64(1) << (keys >> 6 * index & 63)
    return masks
