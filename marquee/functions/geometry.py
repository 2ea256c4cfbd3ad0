"""Norm and direction helpers for non-negative vectors stored as the rows of a NumPy array."""

import numpy as np

# Bit limits for a Z-order code stored in a 64-bit integer: in total and per element.
CODE_BITS = 60
MAX_BITS_PER_ELEMENT = 16


def normalize_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return unit vectors and L2 norms, avoiding overflow from squaring. Zero vectors stay zero."""
    norms = np.hypot.reduce(vectors, axis=1)
    return vectors / np.where(norms > 0, norms, 1)[:, None], norms


def bucket_norms(norms: np.ndarray) -> np.ndarray:
    """Bucket norms on a log scale. The bucket index increases by two each time the norm halves."""
    return -np.rint(2 * np.log2(np.maximum(norms, 1e-300))).astype(np.int64)


def z_order(directions: np.ndarray) -> np.ndarray:
    """Compute Z-order codes by interleaving leading bits, so similar directions sort together."""
    elements = directions[:, :CODE_BITS]
    dim = elements.shape[1]
    bits = min(MAX_BITS_PER_ELEMENT, CODE_BITS // dim)
    quantized = np.minimum(elements * 2**bits, 2**bits - 1).astype(np.int64)
    bit_weights = 1 << np.arange(dim)
    return sum(
        ((quantized >> bit & 1) @ bit_weights) << (bit * dim) for bit in range(bits)
    )
