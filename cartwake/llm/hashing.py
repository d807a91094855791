"""64-bit integer hashing for scalars and NumPy arrays."""

import numpy as np

# SplitMix64 increment and multipliers (Steele, Lea and Flood, 2014).
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MIX_MULTIPLIER_1 = 0xBF58476D1CE4E5B9
_MIX_MULTIPLIER_2 = 0x94D049BB133111EB

_UINT64_MASK = 2**64 - 1


def mix64(values: np.ndarray | int) -> np.ndarray | int:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIER_1 & _UINT64_MASK
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIER_2 & _UINT64_MASK
    return values ^ (values >> 31)
