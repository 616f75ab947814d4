"""Portable seeded hashing.

``h(s)`` is the integer value of the first 8 hex digits of the MD5 digest of
the UTF-8 text ``s``.  It is a plain built-in expression, so every engine
that has ``md5`` gives the same numbers, and it stays inside code generation.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

# Modulus of the MinHash family and of word ids: the Mersenne prime 2^31 - 1.
PRIME = 2147483647


def md5_prefix_int(text: Column) -> Column:
    """h(text) as BIGINT, in [0, 2^32)."""
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def md5_prefix_int_py(text: str) -> int:
    """The same hash in plain Python, for building small coefficient tables."""
    return int(hashlib.md5(text.encode("utf-8")).hexdigest()[:8], 16)


def minhash_coefficients(n: int = 120, prime: int = PRIME) -> tuple[list[int], list[int]]:
    """Coefficients of the MinHash family (a_i x + b_i) mod p for i in 0..n-1.

    a_i = 1 + h("a:i") mod (p - 1) and b_i = h("b:i") mod p, so a_i x + b_i
    stays below 2^63 for every id x < p.
    """
    a = [1 + md5_prefix_int_py(f"a:{i}") % (prime - 1) for i in range(n)]
    b = [md5_prefix_int_py(f"b:{i}") % prime for i in range(n)]
    return a, b
