"""A keyed permutation of mixed-radix numbers, implemented as a column expression.

Uses an alternating Feistel network with modular addition, following Black and Rogaway, "Ciphers
with Arbitrary Finite Domains" (2002). The two halves are the even and odd array indices.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cupel.functions.columns import bind_once

_ROUNDS = 10


def permute(
    values: Column, radices: Column, key: Column, *, inverse: bool = False
) -> Column:
    """Apply a keyed bijection over arrays in which each value is less than its radix.

    Each round adds a keyed SHA-256 of one half to the other half; the inverse subtracts it.
    """
    sign, rounds = (-1, range(_ROUNDS)[::-1]) if inverse else (1, range(_ROUNDS))

    def apply_round(state: Column, round_index: Column) -> Column:
        fixed_half = F.filter(state, lambda _, index: (index + round_index) % 2 == 1)
        seed = F.sha2(
            F.concat(
                key, F.to_json(F.array(F.array(round_index), radices, fixed_half))
            ),
            256,
        )

        def shift_value(digest: Column, value: Column, index: Column) -> Column:
            element_hash = F.sha2(F.concat(digest, index.cast("string")), 256)
            shift = F.conv(F.left(element_hash, F.lit(15)), 16, 10).cast("bigint")
            shifted = F.pmod(value + sign * shift, radices[index]).cast("int")
            return F.when((index + round_index) % 2 == 0, shifted).otherwise(value)

        return bind_once(
            seed,
            lambda digest: F.transform(state, lambda v, i: shift_value(digest, v, i)),
        )

    return F.aggregate(F.lit(list(rounds)), values.cast("array<int>"), apply_round)
