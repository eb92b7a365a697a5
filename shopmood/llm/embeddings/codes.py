"""Int8 quantization of unit vectors, with a bound on the resulting cosine similarity error.

A unit vector u is stored as integers q and a scale s. Its error e is the L2 norm of u - sq. For two such vectors,

    u.v - (sq).(s'q') = (u - sq).v + sq.(v - s'q') <= e + (1 + e) e' = (1 + e)(1 + e') - 1

by the Cauchy-Schwarz inequality. A pair cannot match if its quantized product plus this bound is below the threshold.
"""

from dataclasses import dataclass

import numpy as np

_QUANTIZATION_LEVELS = 127

# Covers all floating-point error in the bound, which takes a few single-precision operations on values near 1.
_TOLERANCE = 1e-5


@dataclass(frozen=True)
class Codes:
    """Quantized vectors, each stored as a row of ``integers``, a scale and a quantization error."""

    integers: np.ndarray
    scales: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> "Codes":
        """Normalize and quantize the rows of a matrix. Rows must be finite and non-zero."""
        normalized = rescale_vectors(vectors)
        normalized /= np.linalg.norm(normalized, axis=1, keepdims=True)
        scales = (np.abs(normalized).max(axis=1) / _QUANTIZATION_LEVELS).astype(
            np.float32
        )
        quantized = np.rint(normalized / scales[:, None])
        errors = np.linalg.norm(normalized - quantized * scales[:, None], axis=1)
        return cls(quantized.astype(np.int8), scales, errors.astype(np.float32))

    def __getitem__(self, rows: slice) -> "Codes":
        return Codes(self.integers[rows], self.scales[rows], self.errors[rows])

    def cosine_ceilings(self, other: "Codes") -> np.ndarray:
        """Return pairwise upper bounds on the cosine similarity between these vectors and those in ``other``."""
        # NumPy matrix multiplication is only fast for floats, so use a float type that represents every sum exactly.
        dtype = (
            np.float32
            if self.integers.shape[1] * _QUANTIZATION_LEVELS**2 <= 2**24
            else np.float64
        )
        bounds = self.integers.astype(dtype) @ other.integers.astype(dtype).T
        bounds *= self.scales[:, None]
        bounds *= other.scales
        bounds += np.outer(1 + self.errors, 1 + other.errors)
        bounds += _TOLERANCE - 1
        return bounds


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two to avoid overflow and underflow when squaring, preserving cosine similarity."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors.astype(np.float64), -exponents)
