"""Column expressions against plain-Python versions on many random cases.

All inputs are generated here from a fixed seed."""

import datetime as dt
import random
import re
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from martlens.functions import exact_mean, floor_days_between, parse_timestamp, row_round, title_label, title_words

RNG = random.Random(20270110)


def test_exact_mean_against_decimal(spark):
    groups = []
    for g in range(400):
        n = RNG.choice([1, 2, 3, 4, 7, 40])
        groups += [(g, RNG.randint(-100000, 100000) / 100 if RNG.random() > 0.1 else None) for _ in range(n)]
    df = spark.createDataFrame(groups, "g long, x double")
    got = dict(df.groupBy("g").agg(exact_mean(F.col("x"), 2, 2)).collect())
    for g in {g for g, _ in groups}:
        xs = [Decimal(str(x)) for gg, x in groups if gg == g and x is not None]
        want = None if not xs else float((sum(xs) / len(xs)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
        assert got[g] == want, (g, xs, got[g], want)


def test_row_round_against_python_round(spark):
    xs = [RNG.randint(-10**7, 10**7) / 1000 * RNG.choice([0.25, 0.2, 1.0, 0.243]) for _ in range(2000)]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = [r[0] for r in df.select(row_round(F.col("x"), 2)).collect()]
    # Python's round on the scaled double is half to even, like the row rule.
    assert got == [round(x * 100) / 100 for x in xs]


_PIECES = ["a", "b", "é", "Z", "ç", "3", "0", "_", "-", "'", " ", "\t", "&", "x", "Q", "ñ", "Ü"]


def test_labels_against_python_title(spark):
    words = ["".join(RNG.choice(_PIECES) for _ in range(RNG.randint(0, 14))) for _ in range(2000)]
    df = spark.createDataFrame([(w,) for w in words], "s string")
    rows = df.select("s", title_label(F.col("s")).alias("l"), title_words(F.col("s")).alias("u")).collect()
    for r in rows:
        assert r.u == r.s.replace("_", " ").title(), r.s
        assert r.l == r.s.replace("_", " ").title().strip(), r.s


def _python_parse(s):
    if s is None or not re.fullmatch(r"\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}(\.\d+)?)?", s):
        return None
    try:
        if len(s) == 10:
            return dt.datetime.strptime(s, "%Y-%m-%d")
        base = dt.datetime.strptime(s[:19], "%Y-%m-%d %H:%M:%S")
        frac = s[20:]
        return base + dt.timedelta(microseconds=int((frac + "000000")[:6])) if frac else base
    except ValueError:
        return None


def test_timestamp_parsing_against_python(spark):
    texts = []
    for _ in range(2000):
        y, mo, d = RNG.randint(1999, 2020), RNG.randint(0, 13), RNG.randint(0, 32)
        h, mi, se = RNG.randint(0, 25), RNG.randint(0, 61), RNG.randint(0, 61)
        form = RNG.randint(0, 4)
        if form == 0:
            texts.append(f"{y:04d}-{mo:02d}-{d:02d}")
        elif form == 1:
            texts.append(f"{y:04d}-{mo:02d}-{d:02d} {h:02d}:{mi:02d}:{se:02d}")
        elif form == 2:
            texts.append(f"{y:04d}-{mo:02d}-{d:02d} {h:02d}:{mi:02d}:{se:02d}.{RNG.randint(0, 999):03d}")
        elif form == 3:
            texts.append(f"{d:02d}/{mo:02d}/{y:04d} {h:02d}:{mi:02d}")
        else:
            texts.append(RNG.choice(["", "not-a-date", None, "2018", f"{y}-{mo}-{d}"]))
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(parse_timestamp(F.col("s"))).collect()]
    assert got == [_python_parse(t) for t in texts]


def test_floor_days_against_integer_division(spark):
    base = dt.datetime(2018, 1, 1)
    pairs = []
    for _ in range(2000):
        delta = RNG.choice([RNG.randint(-40 * 86400, 40 * 86400), RNG.choice([-1, 0, 1, 86399, 86400, -86400, -86401])])
        pairs.append((base, base + dt.timedelta(seconds=delta, microseconds=RNG.choice([0, 0, 1, 999999]))))
    df = spark.createDataFrame(pairs, "a timestamp_ntz, b timestamp_ntz")
    got = [r[0] for r in df.select(floor_days_between(F.col("a"), F.col("b"))).collect()]

    def us(t):
        return (t - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)

    assert got == [(us(b) - us(a)) // 86_400_000_000 for a, b in pairs]
