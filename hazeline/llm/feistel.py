"""A keyed permutation of tuples of bounded integers, as a column expression.

This is an alternating Feistel network with modular addition (Black and Rogaway, "Ciphers with
arbitrary finite domains", 2002). The fields at even and odd indices form the two halves. Each round
adds a keyed SHA-256 of one half to each field of the other, modulo the size of that field's range.
"""

from hashlib import sha256

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat_ws,
    conv,
    forall,
    lit,
    pmod,
    sha2,
    struct,
    substring,
    transform,
    when,
)

ROUNDS = 12


def field(value: Column, low: Column | int, high: Column | int) -> Column:
    """Build a struct of ``value`` and inclusive bounds ``low`` and ``high``; at most 18 digits."""
    parts = {"value": value, "low": low, "high": high}
    return struct(
        *(lit(part).try_cast("long").alias(name) for name, part in parts.items())
    )


def in_range(fields: Column) -> Column:
    """Check whether every field in the array has a value within its bounds."""
    return forall(fields, lambda item: item["value"].between(item["low"], item["high"]))


def permute(fields: Column, key: str, tweak: Column, inverse: bool = False) -> Column:
    """Return the permuted values of ``fields``. Each ``tweak`` gives an independent permutation."""
    key_hash = lit(sha256(key.encode()).hexdigest())

    def apply_round(values: Column, round_num: Column) -> Column:
        other_half = F.filter(values, lambda _, index: index % 2 != round_num % 2).cast(
            "array<string>"
        )

        def shift_value(value: Column, index: Column) -> Column:
            message = concat_ws(
                ":", key_hash, tweak, round_num.cast("string"), index.cast("string")
            )
            digest = sha2(concat_ws(":", message, other_half), 256)
            offset = conv(substring(digest, 1, 15), 16, 10).cast("long")
            low = fields[index]["low"]
            high = fields[index]["high"]
            shifted = low + pmod(
                value - low + (-offset if inverse else offset), high - low + 1
            )
            return when(index % 2 == round_num % 2, shifted).otherwise(value)

        return transform(values, shift_value)

    round_nums = lit(sorted(range(ROUNDS), reverse=inverse))
    return aggregate(round_nums, fields["value"], apply_round)
