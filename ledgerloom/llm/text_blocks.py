"""Text bit-packed into an array of longs (blocks), so built-in expressions can slice and compare it without allocating.

Each block packs the low five bits of twelve characters, with the first in the most significant position. Equal characters
get equal codes, so the encoding never increases edit distance. The last block is zero-padded.
"""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK_CHARS = 12
_BITS_PER_CHAR = 5
_BLOCK_BITS = BLOCK_CHARS * _BITS_PER_CHAR
_SINGLE_BYTE_ENCODING = "ISO-8859-1"
# Masks for the high bit of each character pair and for its remaining bits.
_PAIR_HIGH_BIT_MASK = sum(
    1 << bit for bit in range(2 * _BITS_PER_CHAR - 1, _BLOCK_BITS, 2 * _BITS_PER_CHAR)
)
_PAIR_LOW_BITS_MASK = 2**_BLOCK_BITS - 1 - _PAIR_HIGH_BIT_MASK


def low_bytes(text: Column) -> Column:
    """Return the low byte of each character, with enough zero padding to fill the last block."""
    low_byte_chars = F.regexp_replace(
        F.decode(F.encode(text, "UTF-32"), _SINGLE_BYTE_ENCODING), "(?s)...(.)", "$1"
    )
    encoded = F.encode(
        F.when(text.rlike(r"\A[\x00-\xFF]*+\z"), text).otherwise(low_byte_chars),
        _SINGLE_BYTE_ENCODING,
    )
    return F.concat(encoded, F.lit(bytes(BLOCK_CHARS - 1)))


def to_blocks(bytes_col: str, length_col: str) -> Column:
    """Pack a text into blocks, given the names of the columns holding its `low_bytes` and its length."""
    half_chars = BLOCK_CHARS // 2

    def pack_half_block(acc: Column, raw_half: Column) -> Column:
        mask = 2**_BITS_PER_CHAR - 1
        char_bits = (
            F.shiftright(raw_half, (8 - _BITS_PER_CHAR) * i).bitwiseAND(
                mask << _BITS_PER_CHAR * i
            )
            for i in range(half_chars)
        )
        return sum(char_bits, F.shiftleft(acc, half_chars * _BITS_PER_CHAR))

    def pack_block(start: Column) -> Column:
        raw_halves = (
            F.conv(
                F.hex(F.substr(bytes_col, start + offset, F.lit(half_chars))), 16, 10
            ).cast("long")
            for offset in (0, half_chars)
        )
        return F.aggregate(F.array(*raw_halves), F.lit(0).cast("long"), pack_half_block)

    return F.transform(F.sequence(F.lit(1), length_col, F.lit(BLOCK_CHARS)), pack_block)


def block_index(char_index: Column) -> Column:
    """Return the index of the block containing a character. Both indices are 0-based."""
    return F.call_function("div", char_index, F.lit(BLOCK_CHARS)).cast("int")


def shift_blocks(block_cols: Sequence[str], shift_chars: str) -> list[Column]:
    """Shift consecutive block columns left by `shift_chars` characters, which must not exceed one block."""
    shifted_exprs = (
        _cross_block_bits_sql(*block_pair, f"{shift_chars} * {_BITS_PER_CHAR}")
        for block_pair in pairwise([*block_cols, "0L"])
    )
    return [F.expr(f"{bits} & {2**_BLOCK_BITS - 1}L") for bits in shifted_exprs]


def block_prefix(block: Column, num_chars: Column) -> Column:
    """Return the first `num_chars` characters of a block as an integer, or the whole block if it is shorter."""
    return F.call_function(
        "shiftright",
        block,
        F.greatest(BLOCK_CHARS - num_chars, F.lit(0)) * _BITS_PER_CHAR,
    )


def edit_distance_lower_bound(
    block: str, other_blocks: Sequence[str], max_shift: int, num_chars: Column
) -> Column:
    """Return a lower bound on the edits in a block's first `num_chars` characters, assuming none shifts more than `max_shift`.

    `other_blocks` holds the other text's previous, aligned and next blocks. The block is compared in character
    pairs, and each pair with no match within `max_shift` positions requires a separate edit.
    """
    positions = (
        divmod(BLOCK_CHARS + shift, BLOCK_CHARS)
        for shift in range(-max_shift, max_shift + 1)
    )
    shifted_exprs = (
        _cross_block_bits_sql(
            *other_blocks[index : index + 2], str(offset * _BITS_PER_CHAR)
        )
        for index, offset in positions
    )
    # Adding the mask carries any difference in a pair's low bits into its high bit.
    mismatch_exprs = (
        f"((({block} ^ {other}) & {_PAIR_LOW_BITS_MASK}L) + {_PAIR_LOW_BITS_MASK}L)"
        for other in shifted_exprs
    )
    unmatched_pairs = F.expr(" & ".join([*mismatch_exprs, f"{_PAIR_HIGH_BIT_MASK}L"]))
    return F.bit_count(block_prefix(unmatched_pairs, num_chars.bitwiseAND(-2)))


def blocks_to_base32(block_cols: Sequence[str]) -> Column:
    """Encode the blocks as a single string with one base-32 digit per character."""
    return F.concat(
        *(
            F.lpad(F.conv(block, 10, 2**_BITS_PER_CHAR), BLOCK_CHARS, "0")
            for block in block_cols
        )
    )


def _cross_block_bits_sql(block: str, next_block: str, bit_offset: str) -> str:
    """Build SQL that reads across two adjacent blocks from `bit_offset`. Bits above the block width are not masked."""
    return f"(shiftleft({block}, {bit_offset}) | shiftright({next_block}, {_BLOCK_BITS} - {bit_offset}))"
