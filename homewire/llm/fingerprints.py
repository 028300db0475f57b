"""Document fingerprints: every shingle hash below a fixed fraction of the hash range.

The threshold is the same for all documents, so a fingerprint grows with its document.  The
smallest hash always stays, so that a short text has a fingerprint too.  The fingerprint of several
texts together is the union of theirs, cut by the same rule, and the share of a small document held
in a very large one can be estimated from their fingerprints alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homewire.llm.common import SPACE

# Words in a shingle, and the share of shingles that a fingerprint keeps.
SHINGLE = 5
FRACTION = 0.25


def _below(fraction: float) -> Column:
    return F.lit(int(-(2**63) + fraction * 2**64))


def sketch(text: Column, fraction: float = FRACTION) -> Column:
    """The sorted distinct hashes below the threshold, of all five-word shingles of a whole text.

    If none is below it, the smallest one stands alone.  A text with fewer words is one shingle; a
    null or empty text has none.
    """
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), f"[{SPACE}]+"), lambda w: w != "")
    below = _below(fraction)

    def kept(w: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(w) - (SHINGLE - 1), F.lit(1)))
        hashes = F.transform(starts, lambda i: F.xxhash64(F.slice(w, i, SHINGLE)))
        low = F.array_sort(F.array_distinct(F.filter(hashes, lambda h: h < below)))
        # In an array of one as well, so that only texts without a low hash are hashed again.
        some = F.transform(F.array(low), lambda x: F.when(F.size(x) > 0, x).otherwise(F.array(F.array_min(hashes))))[0]
        return F.when(F.size(w) > 0, some)

    # The words stand in an array of one, so that they are split once for all their uses.
    found = F.transform(F.array(words), kept)[0]
    return F.coalesce(found, F.array().cast("array<bigint>"))


def merged(sketches: DataFrame, by: str, column: str = "sketch") -> DataFrame:
    """``by`` and the fingerprint of each group's texts taken together, from their fingerprints alone.

    Only distinct hashes are grouped, so a group may be of any size as long as its fingerprint fits a row.
    Groups of texts without words have no row.
    """
    hashes = sketches.select(by, F.explode(column).alias("hash")).distinct()
    below = F.col("hash") < _below(FRACTION)
    return hashes.groupBy(by).agg(
        F.collect_list(F.when(below, F.col("hash"))).alias("low"), F.min("hash").alias("least")
    ).select(by, F.when(F.size("low") > 0, F.array_sort("low")).otherwise(F.array("least")).alias(column))


def as_text(hashes: Column) -> Column:
    """A fingerprint as text: 16 hexadecimal digits a hash."""
    return F.array_join(F.transform(hashes, lambda h: F.lpad(F.hex(h), 16, "0")), "")


def containment(part: Column, whole: Column) -> Column:
    """Estimated share of the shingles of ``part`` that ``whole`` has; 0 for an empty fingerprint.

    A single hash above the threshold tells only equal short texts apart from others: a longer
    ``whole`` may hold that shingle without keeping its hash.
    """
    return F.when(F.size(part) > 0, F.size(F.array_intersect(part, whole)) / F.size(part)).otherwise(F.lit(0.0))


def likeness(a: Column, b: Column) -> Column:
    """Shared hashes as a share of both fingerprints, from 0 to 1; 1 if both are empty."""
    both = F.size(a) + F.size(b)
    return F.when(both > 0, F.lit(2.0) * F.size(F.array_intersect(a, b)) / both).otherwise(F.lit(1.0))
