"""Incremental document fingerprints based on homomorphic hashing of paragraph multisets.

Each paragraph (non-empty line) is hashed to a wide vector, and a fingerprint is the sum of those
vectors. It has two parts:

* 1,024 uniform lanes, summed modulo 2**16. These are collision-resistant even on adversarial input,
  up to 65,535 copies of a paragraph (the lattice hash of Bellare and Micciancio, 1997).
* 512 lanes of plus or minus the square root of the paragraph length, summed modulo 2**32. Their
  inner product estimates the bytes in shared paragraphs (Alon, Matias and Szegedy, 1996).

Paragraph order is ignored. Null texts and texts without paragraphs have a zero fingerprint. Rows
are processed independently, so there is no shuffle and duplicate rows get identical results.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signfold.llm.batches import Columns, with_arrow_udf_columns
from signfold.llm.columns import sanitize_text

EXACT_LANES = 1024
SIMILARITY_LANES = 512

_EXACT_BYTES = 2 * EXACT_LANES
_HASH_BYTES = _EXACT_BYTES + SIMILARITY_LANES // 8
_PARAGRAPH_BATCH_SIZE = 4096
_BELOW_ONE = 1 - 1e-9


def fingerprint_texts(documents: DataFrame) -> DataFrame:
    """Add a binary ``fingerprint`` column computed from the full ``text``."""

    def hash_texts(texts: pa.Array) -> Columns:
        hasher = _Hasher()
        return [[bytes(hasher.total(_paragraphs(text))) for text in texts.to_pylist()]]

    return with_arrow_udf_columns(
        documents, hash_texts, [_utf8("text")], "fingerprint binary"
    )


def update_fingerprints(
    df: DataFrame, inserted_col: str = "inserted", deleted_col: str = "deleted"
) -> DataFrame:
    """Update ``fingerprint`` incrementally from text columns of inserted and deleted paragraphs.

    The full document is not needed. A null fingerprint is treated as that of an empty document.
    """

    def update_batch(*columns: pa.Array) -> Columns:
        hasher = _Hasher()
        updated = []
        for stored, inserted, deleted in zip(
            *[column.to_pylist() for column in columns]
        ):
            delta = hasher.total(_paragraphs(inserted)) - hasher.total(
                _paragraphs(deleted)
            )
            updated.append(bytes(Fingerprint.parse(stored) + delta))
        return [updated]

    inputs = [F.col("fingerprint"), _utf8(inserted_col), _utf8(deleted_col)]
    return with_arrow_udf_columns(df, update_batch, inputs, "fingerprint binary")


def compare_fingerprints(df: DataFrame, left: str, right: str) -> DataFrame:
    """Add the similarity of two fingerprint columns as ``likeness``; see `Fingerprint.likeness`."""

    def compare_batch(*columns: pa.Array) -> Columns:
        pairs = zip(*[map(Fingerprint.parse, column.to_pylist()) for column in columns])
        return [[a.likeness(b) for a, b in pairs]]

    return with_arrow_udf_columns(
        df, compare_batch, [F.col(left), F.col(right)], "likeness double"
    )


def compare_versions(documents: DataFrame, version_cols: Sequence[str]) -> DataFrame:
    """Fingerprint ``text`` and ``version_cols`` in one pass, and compare each version to ``text``.

    Adds ``fingerprint`` and, for each column ``v``, ``v_fingerprint`` and the similarity ``near_v``.
    If a version shares most paragraphs with ``text``, its fingerprint is derived incrementally
    from only the inserted and deleted paragraphs.
    """

    def compare_row(
        hasher: _Hasher, text: bytes, *version_texts: bytes
    ) -> list[bytes | float]:
        old_paragraphs = _paragraphs(text)
        base_fp = hasher.total(old_paragraphs)
        values = [bytes(base_fp)]
        for new_paragraphs in map(_paragraphs, version_texts):
            inserted = new_paragraphs - old_paragraphs
            deleted = old_paragraphs - new_paragraphs
            if len(inserted) + len(deleted) <= len(new_paragraphs):
                version_fp = base_fp + hasher.total(inserted) - hasher.total(deleted)
            else:
                version_fp = hasher.total(new_paragraphs)
            values += [bytes(version_fp), base_fp.likeness(version_fp)]
        return values

    def compare_batch(*columns: pa.Array) -> Columns:
        hasher = _Hasher()
        rows = zip(*[column.to_pylist() for column in columns])
        return list(zip(*[compare_row(hasher, *row) for row in rows]))

    fields = [
        f"`{name}_fingerprint` binary, `near_{name}` double" for name in version_cols
    ]
    inputs = [_utf8(name) for name in ("text", *version_cols)]
    return with_arrow_udf_columns(
        documents, compare_batch, inputs, ", ".join(["fingerprint binary", *fields])
    )


@dataclass(frozen=True, eq=False)
class Fingerprint:
    """A lattice hash and a similarity sketch. Integer overflow provides the modular arithmetic."""

    exact: np.ndarray
    sketch: np.ndarray

    @classmethod
    def parse(cls, data: bytes | None) -> Fingerprint:
        """Deserialize the output of ``bytes(fingerprint)``. Null gives the zero fingerprint."""
        if data is None:
            return cls(np.zeros(EXACT_LANES, "<u2"), np.zeros(SIMILARITY_LANES, "<i4"))
        exact = np.frombuffer(data, "<u2", EXACT_LANES)
        return cls(exact, np.frombuffer(data, "<i4", SIMILARITY_LANES, _EXACT_BYTES))

    def __bytes__(self) -> bytes:
        return self.exact.tobytes() + self.sketch.tobytes()

    def __add__(self, other: Fingerprint) -> Fingerprint:
        return Fingerprint(self.exact + other.exact, self.sketch + other.sketch)

    def __sub__(self, other: Fingerprint) -> Fingerprint:
        return Fingerprint(self.exact - other.exact, self.sketch - other.sketch)

    def likeness(self, other: Fingerprint) -> float:
        """Estimate the byte-weighted Jaccard similarity of the paragraphs, to within about 0.03.

        Returns 1 if and only if the two paragraph multisets are equal.
        """
        if bytes(self) == bytes(other):
            return 1.0
        left = self.sketch.astype(float)
        right = other.sketch.astype(float)
        intersection = left @ right
        union = max(left @ left + right @ right - intersection, 1.0)
        return min(max(intersection / union, 0.0), _BELOW_ONE)


class _Hasher(dict[bytes, bytes]):
    """Caches recent paragraph hashes, since adjacent texts often share paragraphs."""

    def __missing__(self, paragraph: bytes) -> bytes:
        if len(self) >= _PARAGRAPH_BATCH_SIZE:
            self.clear()
        digest = self[paragraph] = hashlib.shake_128(paragraph).digest(_HASH_BYTES)
        return digest

    def total(self, multiset: Counter[bytes]) -> Fingerprint:
        paragraphs = list(multiset.elements())
        total = Fingerprint.parse(None)
        for start in range(0, len(paragraphs), _PARAGRAPH_BATCH_SIZE):
            batch = paragraphs[start : start + _PARAGRAPH_BATCH_SIZE]
            digests = b"".join([self[paragraph] for paragraph in batch])
            hashes = np.frombuffer(digests, np.uint8).reshape(len(batch), _HASH_BYTES)
            exact = hashes[:, :_EXACT_BYTES].view("<u2").sum(axis=0, dtype="<u2")
            weights = np.rint(np.sqrt([len(paragraph) for paragraph in batch]))
            sketch = (
                2 * (weights @ np.unpackbits(hashes[:, _EXACT_BYTES:], axis=1))
                - weights.sum()
            )
            total += Fingerprint(exact, sketch.astype("<i4"))
        return total


def _paragraphs(text: bytes) -> Counter[bytes]:
    return Counter(filter(None, text.split(b"\n")))


def _utf8(column: str) -> Column:
    return sanitize_text(column).cast("binary")
