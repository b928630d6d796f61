"""Repeatable pseudo-random numbers decided by a seed and a key.

``rand(seed)`` depends on how rows are partitioned; these values depend only
on the seed and the key, so a rerun on any cluster layout gives the same
draw.  The first 13 hex digits of ``md5("seed:key")`` form an integer ``h``
below 2^52, and ``(h + 0.5) / 2^52`` is uniform on (0, 1).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def uniform_from_key(key: Column | str, seed: int | str) -> Column:
    key = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    h = F.conv(F.substring(digest, 1, 13), 16, 10).cast("double")
    return (h + F.lit(0.5)) / F.lit(float(2 ** 52))


def weighted_label(key: Column | str, weights, seed: int | str) -> Column:
    """One label of ``weights`` (pairs of label and relative weight) per key,
    label ``i`` with probability ``w_i / sum(w)``, decided only by the seed
    and the key: the key's uniform value is compared with the running shares
    of the weights in the order given."""
    weights = [(label, float(w)) for label, w in weights]
    total = sum(w for _, w in weights)
    if not weights or total <= 0 or any(w < 0 for _, w in weights):
        raise ValueError("weights must be non-negative with a positive sum")
    u = uniform_from_key(key, seed)
    out = F.lit(weights[-1][0])
    running = 0.0
    bounds = []
    for label, w in weights[:-1]:
        running += w
        bounds.append((label, running / total))
    for label, bound in reversed(bounds):
        out = F.when(u < F.lit(bound), F.lit(label)).otherwise(out)
    return out
