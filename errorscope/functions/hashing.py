"""Repeatable random draws keyed by data, not by partitioning.

`F.rand` and `randomSplit` depend on how rows are laid out across partitions, so
the same job can draw differently after a repartition or a lost executor. Every
random choice in this library instead comes from a keyed hash: the MD5 of the
keys joined by ':' gives 13 hex digits (52 bits), divided by 2^52. Any engine
that has MD5 can reproduce the draw, which makes the results checkable.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_52 = float(2**52)


def _as_text(key) -> Column:
    if isinstance(key, Column):
        return key.cast("string")
    return F.lit(str(key))


def keyed_uniform(*keys) -> Column:
    """A uniform draw in [0, 1) from the MD5 of `keys` joined by ':'.

    Keys are Columns or Python values; integers and strings only, so that the
    text form is the same in every engine.
    """
    text = F.concat_ws(":", *[_as_text(k) for k in keys])
    digits = F.substring(F.md5(text), 1, 13)
    return F.conv(digits, 16, 10).cast("long") / F.lit(TWO_POW_52)


def text_columns(texts: np.ndarray) -> list[np.ndarray]:
    """The characters of ASCII texts of one length, as one array per position."""
    return list(texts.view(np.uint8).reshape(len(texts), -1).T.astype(np.uint32))


_SINES = [int(abs(math.sin(i + 1)) * 2**32) for i in range(64)]
_SHIFTS = [7, 12, 17, 22] * 4 + [5, 9, 14, 20] * 4 + [4, 11, 16, 23] * 4 + [6, 10, 15, 21] * 4
_START = (0x67452301, 0xEFCDAB89, 0x98BADCFE, 0x10325476)


def _block(keys) -> list[np.ndarray]:
    """The 16 words that MD5 reads for `keys` joined by ':', of at most 55 characters."""
    columns = []
    for key in keys:
        columns += [np.uint32(c) for c in key.encode()] if isinstance(key, str) else key
        columns.append(np.uint32(ord(":")))
    columns[-1] = np.uint32(0x80)
    if len(columns) > 56:
        raise ValueError("keys are longer than 55 characters")
    words = [np.uint32(0)] * 16
    for at, column in enumerate(columns):
        words[at // 4] = words[at // 4] | (column << np.uint32(8 * (at % 4)))
    words[14] = np.uint32(8 * (len(columns) - 1))
    return words


def keyed_uniforms(*keys) -> np.ndarray:
    """The draws of `keyed_uniform` for whole arrays of keys inside a task.

    A key is a text, or the `text_columns` of many; their arrays are broadcast
    together. One call costs a few hundred array operations whatever the number
    of draws, so some ten thousand draws a call are best.
    """
    words = _block(keys)
    shape = np.broadcast_shapes(*[w.shape for w in words])
    a, b, c, d = (np.full(shape, v, np.uint32) for v in _START)
    f, high = np.empty(shape, np.uint32), np.empty(shape, np.uint32)
    for i in range(64):
        if i < 16:
            g = i
            np.bitwise_xor(c, d, out=f)
            f &= b
            f ^= d
        elif i < 32:
            g = (5 * i + 1) % 16
            np.bitwise_xor(b, c, out=f)
            f &= d
            f ^= c
        elif i < 48:
            g = (3 * i + 5) % 16
            np.bitwise_xor(b, c, out=f)
            f ^= d
        else:
            g = 7 * i % 16
            np.invert(d, out=f)
            f |= b
            f ^= c
        f += a
        f += words[g] + np.uint32(_SINES[i]) if words[g].ndim else np.uint32((int(words[g]) + _SINES[i]) % 2**32)
        np.right_shift(f, np.uint32(32 - _SHIFTS[i]), out=high)
        f <<= np.uint32(_SHIFTS[i])
        f |= high
        f += b
        a, b, c, d, f = d, f, b, c, a
    a += np.uint32(_START[0])
    b += np.uint32(_START[1])
    return (a.byteswap() * 2.0**20 + (b.byteswap() >> np.uint32(12))) / TWO_POW_52


def keyed_uniform_sql(*keys: str) -> str:
    """The same draw as DuckDB SQL text; keys are SQL expressions."""
    parts = " || ':' || ".join(f"CAST({k} AS VARCHAR)" for k in keys)
    return f"(('0x' || substr(md5({parts}), 1, 13))::BIGINT / 4503599627370496.0)"
