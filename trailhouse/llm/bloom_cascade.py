"""Exact set membership as a column expression, from a cascade of Bloom filters.

The first level holds the listed keys. The second holds the keys of the universe that the first lets through
by mistake, the third the listed keys that the second lets through, and so on until a level makes no mistake.
A key is listed if it passes an odd number of levels before one stops it. That is exact for every key of
the universe, and takes about 1.44 log2(universe / list) + 4 bits per listed key. See Larisch et al.,
"CRLite: A Scalable System for Pushing All TLS Revocations to All Browsers" (2017).

Keys stay distributed; only the bits are collected, after a check of their size. Only built-in functions are used.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    bit_or,
    call_function,
    col,
    count,
    explode,
    forall,
    getbit,
    lit,
    pmod,
    sequence,
    shiftright,
    split,
    xxhash64,
)

from trailhouse.session import checkpoint_with_metrics

MAX_CASCADE_BYTES = 64 * 2**20
# Enough for a universe that is 2 to the 64 times the list.
BUDGET_BYTES_PER_KEY = 16

_WORD_BITS = 64


@dataclass(frozen=True)
class BloomLevel:
    """One filter. Its ``depth`` seeds its hashes, so that levels make independent mistakes."""

    depth: int
    hashes: int
    bits: int
    words: tuple[int, ...] = ()

    @classmethod
    def sized_for(cls, depth: int, keys: int, error_rate: float) -> BloomLevel:
        """An empty filter that has this rate of false positives once it holds so many keys."""
        hashes = max(1, round(-math.log2(error_rate)))
        return cls(
            depth,
            hashes,
            _WORD_BITS * math.ceil(keys * hashes / math.log(2) / _WORD_BITS),
        )

    def holding(self, keys: DataFrame) -> BloomLevel:
        """The filter with the bits of every ``key`` set."""
        positions = array(
            *(self._position(col("key"), lit(number)) for number in range(self.hashes))
        )
        bits = keys.select(explode(positions).alias("position"))
        mask = call_function(
            "shiftleft", lit(1).cast("long"), _bit_offset(col("position"))
        )
        filled = dict(
            bits.groupBy(_word_index(col("position"))).agg(bit_or(mask)).collect()
        )
        return replace(
            self,
            words=tuple(
                filled.get(index, 0) for index in range(self.bits // _WORD_BITS)
            ),
        )

    def passes(self, key: Column) -> Column:
        """Whether all bits of a key are set. The test ends at the first that is not."""
        # One string reaches the JVM in one call, and the optimizer folds it into a constant array.
        words = split(lit(",".join(map(str, self.words))), ",").cast("array<long>")

        def is_set(number: Column) -> Column:
            position = self._position(key, number)
            return getbit(words[_word_index(position)], _bit_offset(position)) == 1

        return forall(sequence(lit(0), lit(self.hashes - 1)), is_set)

    def _position(self, key: Column, number: Column) -> Column:
        return pmod(xxhash64(lit(self.depth), number, key), lit(self.bits))


@dataclass(frozen=True)
class BloomCascade:
    """Filters that hold listed keys and false positives in turn."""

    levels: tuple[BloomLevel, ...]

    @classmethod
    def build(
        cls, listed: DataFrame, universe: DataFrame, max_bytes: int = MAX_CASCADE_BYTES
    ) -> BloomCascade:
        """The cascade for two tables with a string column ``key``. Keys may repeat; nulls are ignored.

        The universe is scanned twice, and only what passes the first level is shuffled. A cascade travels
        with every task, so one that would exceed ``max_bytes`` is refused with a ``ValueError``.
        """
        key, levels = col("key"), []
        held, held_count = _materialise_and_count(
            listed.select(key).dropna().distinct()
        )
        others = universe.select(key).dropna()
        others_count = others.agg(approx_count_distinct(key)).first()[0]
        while held_count:
            error_rate = min(1 / 16, held_count / max(others_count, 1))
            level = BloomLevel.sized_for(len(levels), held_count, error_rate)
            if sum(each.bits for each in (*levels, level)) > 8 * max_bytes:
                raise ValueError(
                    f"The cascade needs more than {max_bytes} bytes. Split the list or raise the limit."
                )
            levels.append(level.holding(held))
            passed = others.filter(levels[-1].passes(key))
            mistakes = (
                passed.distinct().join(held, "key", "left_anti")
                if len(levels) == 1
                else passed
            )
            (others, others_count), (held, held_count) = (
                held,
                held_count,
            ), _materialise_and_count(mistakes)
        return cls(tuple(levels))

    def contains(self, key: Column) -> Column:
        """Whether a key is listed: exact for listed keys and those of the universe, and false for null."""
        beyond_the_last = lit(False)
        is_held = reduce(
            lambda deeper, level: level.passes(key) & ~deeper,
            reversed(self.levels),
            beyond_the_last,
        )
        return key.isNotNull() & is_held


def _materialise_and_count(keys: DataFrame) -> tuple[DataFrame, int]:
    stored, measured = checkpoint_with_metrics(keys, keys=count("*"))
    return stored, measured["keys"]


def _word_index(position: Column) -> Column:
    return shiftright(position, 6).cast("int")


def _bit_offset(position: Column) -> Column:
    return (position % _WORD_BITS).cast("int")
