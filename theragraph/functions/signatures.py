"""Small per-group Bloom filters, used to drop most non-matching rows before a join shuffles them."""

from pyspark.sql import Column
from pyspark.sql.functions import array, bit_or, col, expr, least

_SIGNATURE_WORDS = 3


def bloom_signature(column: str) -> Column:
    """Aggregate a group's values into a Bloom filter, stored as an array of 64-bit words."""
    return array(*(bit_or(_bit_mask(column, i)) for i in range(_SIGNATURE_WORDS)))


def might_contain(signature: str, column: str) -> Column:
    """Test whether a `bloom_signature` may contain the value. False positives are rare unless the group is large."""
    return least(
        *(
            col(signature)[i].bitwiseAND(_bit_mask(column, i)) != 0
            for i in range(_SIGNATURE_WORDS)
        )
    )


def might_overlap(signature: str, other_signature: str) -> Column:
    """Test whether the groups with these signatures may share a value. False positives are rare for small groups."""
    return least(
        *(
            col(signature)[i].bitwiseAND(col(other_signature)[i]) != 0
            for i in range(_SIGNATURE_WORDS)
        )
    )


def _bit_mask(column: str, word_index: int) -> Column:
    return expr(
        f"shiftleft(1L, int(shiftright(xxhash64({column}), {6 * word_index}) & 63))"
    )
