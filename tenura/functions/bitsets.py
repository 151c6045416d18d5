"""Bitsets of small integers, such as a customer's active months, stored as arrays of 64-bit words.

Bitsets are unioned with ``bit_or``, which ignores overlaps and duplicates, uses constant memory per group and is
partially aggregated before the shuffle, so even a key with billions of rows shuffles only one row per task.

Arguments are column names or SQL expressions. The default size is the number of months in the reporting calendar.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tenura.functions.dates import CALENDAR_MONTHS

# Leave two bits unused so that masks never overflow or become negative.
WORD_BITS = 62


def union_of_spans(lo: str, hi: str, size: int = CALENDAR_MONTHS) -> Column:
    """Aggregate closed intervals into a bitset of ``size`` bits. Intervals with null or reversed bounds are ignored."""
    words = []
    for offset in range(0, size, WORD_BITS):
        width = min(WORD_BITS, size - offset)
        mask = f"{_mask_below(f'{hi} + 1', offset, width)} - {_mask_below(lo, offset, width)}"
        words.append(f"bit_or(if({lo} <= {hi}, {mask}, 0))")
    return F.expr(f"array({', '.join(words)})")


def contains(bitset: str, position: str) -> Column:
    """Return whether the bit at ``position`` is set. Out-of-range positions return false."""
    word = f"get({bitset}, int(({position}) div {WORD_BITS}))"
    return F.expr(
        f"({position}) >= 0 AND getbit({word}, pmod({position}, {WORD_BITS})) <=> 1"
    )


def next_set_bit(bitset: str, start: str = "0") -> Column:
    """Return the position of the first set bit at or after ``start``, or null if there is none."""
    return _lowest_set_bit(
        {
            offset: f"{word} & ~{_mask_below(start, offset)}"
            for offset, word in _word_exprs(bitset).items()
        }
    )


def next_clear_bit(bitset: str, start: str) -> Column:
    """Return the position of the first clear bit at or after ``start``."""
    word_mask = f"{2**WORD_BITS - 1}L"
    return _lowest_set_bit(
        {
            offset: f"~{word} & {word_mask} & ~{_mask_below(start, offset)}"
            for offset, word in _word_exprs(bitset).items()
        }
    )


def last_set_bit(bitset: str) -> Column:
    """Return the position of the highest set bit, or null if there is none."""
    highest_bits = (
        f"if({word} = 0, NULL, {offset} + length(bin({word})) - 1)"
        for offset, word in _word_exprs(bitset).items()
    )
    return F.expr(f"greatest({', '.join(highest_bits)})")


def count_set_bits(bitset: str, size: int = CALENDAR_MONTHS) -> Column:
    """Count the set bits at positions below ``size``."""
    counts = (
        f"bit_count({word} & {_mask_below(str(size), offset)})"
        for offset, word in _word_exprs(bitset, size).items()
    )
    return F.expr(" + ".join(counts))


def count_runs(bitset: str) -> Column:
    """Count runs of consecutive set bits. A run starts at each set bit whose preceding bit is clear."""
    words = list(_word_exprs(bitset).values())
    carries = ["0", *(f"shiftright({word}, {WORD_BITS - 1})" for word in words[:-1])]
    run_counts = (
        f"bit_count({word} & ~(shiftleft({word}, 1) | {carry}))"
        for word, carry in zip(words, carries)
    )
    return F.expr(" + ".join(run_counts))


def to_indicator_array(bitset: str, size: int) -> Column:
    """Convert the bitset to an array of ``size`` doubles: 1 for set bits and 0 otherwise."""
    indicator = f"double(getbit({bitset}[int(i div {WORD_BITS})], i % {WORD_BITS}))"
    return F.expr(f"transform(sequence(0, {size - 1}), i -> {indicator})")


def _word_exprs(bitset: str, size: int = CALENDAR_MONTHS) -> dict[int, str]:
    return {
        offset: f"{bitset}[{offset // WORD_BITS}]"
        for offset in range(0, size, WORD_BITS)
    }


def _mask_below(position: str, offset: int, width: int = WORD_BITS) -> str:
    return f"(shiftleft(1L, least(greatest({position} - {offset}, 0), {width})) - 1)"


def _lowest_set_bit(words: dict[int, str]) -> Column:
    lowest_bits = (
        f"if(({word}) = 0, NULL, {offset} + bit_count(~({word}) & (({word}) - 1)))"
        for offset, word in words.items()
    )
    return F.expr(f"coalesce({', '.join(lowest_bits)})")
