"""Hash function that maps each visitor to a bit index in a bitmap."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Size of the visitor bitmap and multiplier of its hash.
BITMAP_BITS = 2**29
HASH_MULTIPLIER = 61

_MAX_DIGITS = len(str(2**63))
_MAX_BITS = 2**52


def visitor_bit_index(
    bits: int = BITMAP_BITS, multiplier: int = HASH_MULTIPLIER
) -> Column:
    """Return the polynomial hash of ``user_id`` as a decimal string, modulo ``bits``.

    The hash is linear in the character codes, so it equals the weighted sum of the digit values plus the hash of the
    same string with every digit set to zero. This form needs no loop over characters and cannot overflow.
    """
    if not 0 < bits <= _MAX_BITS:
        raise ValueError(f"bits must lie between 1 and {_MAX_BITS}")
    weights = [pow(multiplier, place, bits) for place in range(_MAX_DIGITS + 1)]
    digit_sum = " + ".join(
        f"user_id div {10**place} % 10 * {weights[place]}"
        for place in range(_MAX_DIGITS)
    )

    zero_hashes = [
        ord("0") * sum(weights[:num_digits]) for num_digits in range(_MAX_DIGITS + 1)
    ]
    negative_zero_hashes = [
        zero_hash + ord("-") * weight for zero_hash, weight in zip(zero_hashes, weights)
    ]
    length = "length(string(user_id))"
    base_hash = f"if(user_id < 0, array{tuple(negative_zero_hashes)}[{length} - 1], array{tuple(zero_hashes)}[{length}])"
    return F.expr(f"(abs({digit_sum}) + {base_hash}) % {bits}")
