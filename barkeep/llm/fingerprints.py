"""Document fingerprints: bottom-k sketches of hashed word shingles.

A sketch is the sorted array of the k smallest distinct 64-bit hashes of a
text's shingles. Sketches of parts merge into the sketch of the whole, and two
of them estimate how alike two texts are, how much of one lies in the other and
how many distinct shingles a text has. Texts of at most k shingles compare exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SIZE = 128
SHINGLE = 5
SPACE = r"[\x20\x09-\x0D]+"


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body names it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _smallest(hashes: Column, k: int) -> Column:
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, k)


def sketch(text: Column, k: int = SIZE, shingle: int = SHINGLE) -> Column:
    """The sketch of a text; a text of fewer words than ``shingle`` is one shingle, NULL or no words give no hashes."""
    words = F.filter(F.split(F.coalesce(text, F.lit("")), SPACE), lambda w: w != "")

    def shingles(h: Column) -> Column:
        at = lambda i: F.xxhash64(*[F.get(h, i + j) for j in range(shingle)])
        return (
            F.when(F.size(h) >= shingle, F.transform(F.sequence(F.lit(0), F.size(h) - shingle), at))
            .when(F.size(h) > 0, F.array(F.xxhash64(h)))
            .otherwise(F.array().cast("array<bigint>"))
        )

    return let(F.transform(words, lambda w: F.xxhash64(w)), lambda h: _smallest(shingles(h), k))


def merged(left: Column, right: Column, k: int = SIZE) -> Column:
    """The sketch of two parts together, as if their shingles had been hashed at once."""
    return F.slice(F.sort_array(F.array_union(left, right)), 1, k)


def _shared(left: Column, right: Column, whole: Column) -> Column:
    return F.size(F.array_intersect(whole, F.array_intersect(left, right)))


def resemblance(left: Column, right: Column, k: int = SIZE) -> Column:
    """Estimated share of common shingles in all shingles of both, 0 to 1; two texts without shingles are alike."""
    return let(
        merged(left, right, k),
        lambda whole: F.when(F.size(whole) == 0, 1.0).otherwise(_shared(left, right, whole) / F.size(whole)),
    )


def distinct_shingles(of: Column, k: int = SIZE) -> Column:
    """Estimated number of distinct shingles; exact below k."""
    reach = (F.element_at(of, k).cast("double") + F.lit(2.0**63)) / F.lit(2.0**64)
    return F.when(F.size(of) < k, F.size(of).cast("double")).otherwise(F.lit(k - 1.0) / reach)


def containment(part: Column, whole: Column, k: int = SIZE) -> Column:
    """Estimated share of ``part``'s shingles that ``whole`` has too, 0 to 1; 1 for a part without shingles."""
    union = distinct_shingles(merged(part, whole, k), k)
    share = resemblance(part, whole, k) * union / distinct_shingles(part, k)
    return F.when(F.size(part) == 0, 1.0).otherwise(F.least(F.lit(1.0), share))


def as_text(of: Column) -> Column:
    """A sketch as hexadecimal text, 16 digits a hash."""
    return F.array_join(F.transform(of, lambda h: F.lpad(F.hex(h), 16, "0")), "")
