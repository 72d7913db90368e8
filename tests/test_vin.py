"""VIN check digits: the published vectors and a plain re-statement of the rule."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from motorlens.functions.vin import vin_is_valid

VALUES = dict(zip("ABCDEFGHJKLMNPRSTUVWXYZ", [1, 2, 3, 4, 5, 6, 7, 8, 1, 2, 3, 4, 5, 7, 9, 2, 3, 4, 5, 6, 7, 8, 9]))
WEIGHTS = [8, 7, 6, 5, 4, 3, 2, 10, 0, 9, 8, 7, 6, 5, 4, 3, 2]


def plain_check(vin):
    if vin is None or len(vin) != 17:
        return False
    total = 0
    for ch, w in zip(vin, WEIGHTS):
        if ch in "0123456789":
            total += int(ch) * w
        elif ch.upper() in VALUES:
            total += VALUES[ch.upper()] * w
        else:
            return False
    rem = total % 11
    return ("X" if rem == 10 else str(rem)) == vin[8]


VECTORS = [
    ("1HGCM82633A004352", True),
    ("1HGCM82643A004352", False),
    ("1M8GDM9AXKP042788", True),
    ("1m8gdm9aXkp042788", True),
    ("1M8GDM9AxKP042788", False),
    ("11111111111111111", True),
    ("00000000000000000", True),
    ("1HGCM82633AO04352", False),
    ("1HGCM82633A00435", False),
    (" 1HGCM82633A004352", False),
    ("", False),
    (None, False),
    ("1HGCM826３3A004352", False),
]


def test_vectors(spark):
    df = spark.createDataFrame(VECTORS, "vin string, expected boolean")
    rows = df.select("vin", "expected", vin_is_valid("vin").alias("got")).collect()
    assert [(r.vin, r.got) for r in rows] == [(r.vin, r.expected) for r in rows]


ALPHABET = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz -é"


@settings(max_examples=1, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, min_size=15, max_size=18), min_size=300, max_size=300))
def test_matches_plain_rule(spark, vins):
    # Make many candidates valid by writing their own check digit at position nine.
    fixed = []
    for v in vins:
        if len(v) == 17:
            for digit in "0123456789X":
                candidate = v[:8] + digit + v[9:]
                if plain_check(candidate):
                    fixed.append(candidate)
    rows = [(v,) for v in vins + fixed]
    got = [r[0] for r in spark.createDataFrame(rows, "vin string").select(vin_is_valid(F.col("vin"))).collect()]
    assert got == [plain_check(v) for v, in rows]
