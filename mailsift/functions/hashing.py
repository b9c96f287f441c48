"""Hash functions reproducible outside Spark, for feature hashing and deterministic sampling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mailsift.functions.text import evaluate_once

# 32-bit MurmurHash3 constants and the seed used by Spark ML.
_BLOCK_FACTORS = (0xCC9E2D51, 0x1B873593)
_BLOCK_OFFSET = 0xE6546B64
_FINAL_FACTORS = (0x85EBCA6B, 0xC2B2AE35)
_MURMUR_SEED = 42

# A double can represent at most 13 full hex digits (52 bits) exactly.
_UNIFORM_HEX_DIGITS = 13


def string_hash(text: Column | str) -> Column:
    """Compute the signed 32-bit JVM string hash: ``h = 31 * h + code`` for each character."""
    return F.java_method(F.lit("java.util.Objects"), F.lit("hashCode"), text).cast(
        "int"
    )


def murmur3_hash(text: Column | str) -> Column:
    """Compute the signed 32-bit MurmurHash3 of UTF-8 text, matching Spark ML's ``HashingTF``.

    Spark SQL's ``hash`` is a variant that differs when the byte length is not a multiple of four.
    """

    def update_state(state: Column, hex_digits: Column) -> Column:
        return evaluate_once(
            state.bitwiseXOR(_mix_block(hex_digits)),
            lambda mixed: (_rotate_left(mixed, 13) * 5 + _BLOCK_OFFSET) % 2**32,
        )

    def finalize(state: Column) -> Column:
        for bits, factor in zip((16, 13, 16), (*_FINAL_FACTORS, 1)):
            state = _multiply_uint32(
                state.bitwiseXOR(F.shiftright(state, bits)), factor
            )
        return F.shiftright(F.shiftleft(state, 32), 32).cast("int")

    def compute_hash(hex_digits: Column) -> Column:
        blocks = F.regexp_extract_all(hex_digits, F.lit(".{8}"), 0)
        state = F.aggregate(blocks, F.lit(_MURMUR_SEED).cast("bigint"), update_state)
        state = state.bitwiseXOR(
            _mix_block(F.right(hex_digits, F.length(hex_digits) % 8))
        )
        return evaluate_once(
            state.bitwiseXOR(F.shiftright(F.length(hex_digits), 1)), finalize
        )

    return evaluate_once(F.hex(text), compute_hash)


HASH_FUNCTIONS = {"jvm": string_hash, "murmur3": murmur3_hash}


def hash_bucket(text: Column | str, buckets: int, hashing: str = "jvm") -> Column:
    """Map non-null text to a feature bucket in ``[0, buckets)`` using one of ``HASH_FUNCTIONS``."""
    return F.pmod(HASH_FUNCTIONS[hashing](text), F.lit(buckets))


def seeded_uniform(seed: int, *key: Column | str) -> Column:
    """Return a uniform value in [0, 1) determined only by the seed and the row key.

    Unlike ``rand``, the result is stable across repartitioning and task retries.
    """
    digest = F.md5(F.concat_ws(":", F.lit(seed), *key))
    return (
        F.conv(F.substring(digest, 1, _UNIFORM_HEX_DIGITS), 16, 10).cast("long")
        / 16**_UNIFORM_HEX_DIGITS
    )


def _mix_block(hex_digits: Column) -> Column:
    """Apply the MurmurHash3 mixing step to up to four hex-encoded, little-endian bytes."""
    big_endian = F.regexp_replace(
        F.rpad(hex_digits, 8, "0"), "(..)(..)(..)(..)", "$4$3$2$1"
    )
    product = _multiply_uint32(
        F.conv(big_endian, 16, 10).cast("bigint"), _BLOCK_FACTORS[0]
    )
    return evaluate_once(
        product,
        lambda word: _multiply_uint32(_rotate_left(word, 15), _BLOCK_FACTORS[1]),
    )


def _multiply_uint32(word: Column, factor: int) -> Column:
    # Treating the factor as a signed 32-bit integer preserves the low bits and avoids overflow.
    return (word * ((factor + 2**31) % 2**32 - 2**31)).bitwiseAND(2**32 - 1)


def _rotate_left(word: Column, bits: int) -> Column:
    return F.shiftleft(word, bits) % 2**32 + F.shiftright(word, 32 - bits)
