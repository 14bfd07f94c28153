"""Exact decimal summation of doubles of any magnitude, beyond the 38-digit limit of decimal types.

Each double is interpreted as its decimal string representation and split into nine-digit limbs. A limb's
``place`` is its exponent in base 10^9. Limbs with the same place are summed as integers.
"""

from __future__ import annotations

_LIMB_DIGITS = 9

# A double's string representation has at most 18 digits, which span at most three limbs.
NUM_LIMBS = 3

# Limb sums stay far below this limit, so lower places cannot flip the sign of a total that exceeds it.
_SATURATION_LIMIT = 10**27


def digits_and_exponent(amount: str) -> tuple[str, str]:
    """Build expressions for the signed integer significand and base-10 exponent of a double's string form."""
    mantissa = f"substring_index({amount}, 'E', 1)"
    exponent = (
        f"IF(contains({amount}, 'E'), int(substring_index({amount}, 'E', -1)), 0)"
    )
    return (
        f"bigint(replace({mantissa}, '.', ''))",
        f"{exponent} - length(substring_index({mantissa}, '.', -1))",
    )


def explode_limbs(digits: str, exponent: str) -> str:
    """Explode ``digits`` * 10^``exponent`` into rows of ``place`` and signed ``limb``."""
    shifted = f"abs({digits}) || repeat('0', pmod({exponent}, {_LIMB_DIGITS}))"
    padded = f"lpad({shifted}, {NUM_LIMBS * _LIMB_DIGITS}, '0')"
    stack_args = ", ".join(
        f"int(floor({exponent} / {_LIMB_DIGITS})) + {index}, IF({digits} < 0, -1, 1)"
        f" * bigint(substring({padded}, {-_LIMB_DIGITS * (index + 1)}, {_LIMB_DIGITS}))"
        for index in range(NUM_LIMBS)
    )
    return f"stack({NUM_LIMBS}, {stack_args}) AS (place, limb)"


def total(places: str, limb: str) -> str:
    """Combine limb sums into a struct of the total's leading ``digits`` and their ``place``. The sign is exact.

    ``limb`` is evaluated for each ``place`` in the array ``places``, which must be descending and contiguous.
    """
    initial = "struct(CAST(0 AS decimal(38, 0)) AS digits, 0 AS place)"
    merged = f"struct(CAST(so_far.digits * {10**_LIMB_DIGITS} + ({limb}) AS decimal(38, 0)) AS digits, place AS place)"
    return f"aggregate({places}, {initial}, (so_far, place) -> IF(abs(so_far.digits) > {_SATURATION_LIMIT}, so_far, {merged}))"


def as_double(total_expr: str) -> str:
    """Convert the result of :func:`total` to the nearest double."""
    return (
        f"double({total_expr}.digits || 'E' || ({_LIMB_DIGITS} * {total_expr}.place))"
    )
