"""VIN check-digit validation as a native Spark expression.

A North American VIN has 17 characters. Letters are transliterated to digits,
each position is weighted, and the weighted sum modulo 11 (10 written ``X``)
must equal the ninth character.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Transliteration of VIN letters to digits: A-H are 1-8, J-N are 1-5, P is 7, R is 9, S-Z are 2-9.
VIN_LETTERS = "ABCDEFGHJKLMNPRSTUVWXYZ"
VIN_LETTER_VALUES = "12345678123457923456789"

# Weights of the 17 positions; the ninth (the check digit itself) weighs 0.
VIN_WEIGHTS = [8, 7, 6, 5, 4, 3, 2, 10, 0, 9, 8, 7, 6, 5, 4, 3, 2]

# 17 ASCII digits or letters other than I, O and Q, in either case.
VIN_SHAPE = r"^[0-9A-HJ-NPR-Za-hj-npr-z]{17}\z"


def vin_is_valid(c) -> Column:
    """True exactly when the VIN has a correct check digit; never NULL.

    Letter case does not matter except at the ninth position, where the
    check character must be a digit or an upper-case ``X``.
    """
    vin = F.col(c) if isinstance(c, str) else c
    def expected(digits: Column) -> Column:
        terms = [
            (F.ascii(F.substring(digits, pos + 1, 1)) - 48) * weight
            for pos, weight in enumerate(VIN_WEIGHTS)
            if weight
        ]
        remainder = F.pmod(reduce(lambda a, b: a + b, terms), F.lit(11))
        return F.when(remainder == 10, F.lit("X")).otherwise(remainder.cast("string"))

    # Inside the array the translated text is computed once, not for every position.
    translated = F.array(F.translate(F.upper(vin), VIN_LETTERS, VIN_LETTER_VALUES))
    verdict = F.when(vin.rlike(VIN_SHAPE), F.transform(translated, expected)[0] == F.substring(vin, 9, 1))
    return F.coalesce(verdict, F.lit(False))
