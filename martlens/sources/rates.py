"""BRL to USD rate: extraction from saved converter pages, choice, storage, lookup.

The rate sits in the first ``span`` whose class list contains ``ccOutputRslt``.
Its descendant text pieces are each stripped and joined with no separator,
and the first white-space token must be a plain decimal number; otherwise the
fixed fallback 0.20 is used. So ``0.24<span>12</span>`` gives 0.2412 while
``0.25<span> USD</span>`` joins to ``0.25USD`` and falls back. Zero and
negative rates are accepted as written.

Spark has no HTML parser (``xpath`` needs well-formed XML), so extraction is a
vectorised pandas UDF over the ``html`` column using the standard library's
``html.parser``; everything around it stays in Spark.
"""

from __future__ import annotations

import re
import sys
from html.parser import HTMLParser

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlens.schemas import EXCHANGE_RATES_SCHEMA, FALLBACK_RATE
from martlens.sources.store import TableStore

# Ship this module's code with the UDF, so Python workers need not have the
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# CSS class of the element holding the converted amount on the saved pages.
RESULT_CLASS = "ccOutputRslt"
# Key of the stored rate in exchange_rates.
CURRENCY_PAIR = "BRL_USD"
_PLAIN_DECIMAL = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)")
_RAW_TEXT_TAGS = frozenset({"script", "style", "template"})


class _ResultSpanText(HTMLParser):
    """Collects the text pieces of the first matching span (comments and
    script/style text excluded)."""

    def __init__(self, css_class: str):
        super().__init__(convert_charrefs=True)
        self.css_class = css_class
        self.open: list[str] = []  # elements open inside the matched span, itself first
        self.done = False
        self.raw_text = 0
        self.pieces: list[str] = []

    def handle_starttag(self, tag, attrs):
        if self.done:
            return
        if tag in _RAW_TEXT_TAGS:
            self.raw_text += 1
        if self.open:
            self.open.append(tag)
            return
        if tag != "span":
            return
        classes = " ".join(v or "" for k, v in attrs if k == "class").split()
        if self.css_class in classes:
            self.open = [tag]

    def handle_startendtag(self, tag, attrs):
        # A self-closing span has no text; only whether it matches matters.
        if self.done or tag != "span" or self.open:
            return
        classes = " ".join(v or "" for k, v in attrs if k == "class").split()
        if self.css_class in classes:
            self.done = True

    def handle_endtag(self, tag):
        if tag in _RAW_TEXT_TAGS and self.raw_text:
            self.raw_text -= 1
        if self.done or not self.open:
            return
        # An element closes what was left open inside it; one from outside closes the span.
        while self.open and self.open.pop() != tag:
            pass
        self.done = not self.open

    def handle_data(self, data):
        if self.open and not self.done and not self.raw_text:
            piece = data.strip()
            if piece:
                self.pieces.append(piece)

    def found(self) -> bool:
        return self.done or bool(self.open)


def parse_rate(html: str | None, css_class: str = RESULT_CLASS) -> float | None:
    """The rate on one page, or None when the page has no usable result."""
    if html is None:
        return None
    parser = _ResultSpanText(css_class)
    try:
        parser.feed(html)
        parser.close()
    except Exception:
        return None
    if not parser.found():
        return None
    tokens = "".join(parser.pieces).split()
    if not tokens or not _PLAIN_DECIMAL.fullmatch(tokens[0]):
        return None
    return float(tokens[0])


@F.pandas_udf(T.DoubleType())
def _page_rate(html: pd.Series) -> pd.Series:
    # Nullable floats: a page without a rate is a missing value, not NaN.
    return pd.Series([parse_rate(h) for h in html], index=html.index, dtype="Float64")


def extract_rates(pages: DataFrame, fallback: float = FALLBACK_RATE) -> DataFrame:
    """Per page: ``page_id``, ``rate`` (the fallback when nothing parses) and
    ``used_fallback``."""
    parsed = pages.select("page_id", _page_rate(F.col("html")).alias("_rate"))
    return parsed.select(
        "page_id",
        F.coalesce(F.col("_rate"), F.lit(float(fallback))).alias("rate"),
        F.col("_rate").isNull().alias("used_fallback"),
    )


def select_conversion_rate(
    spark: SparkSession, page_rates: DataFrame | None, explicit: float | None = None,
    fallback: float = FALLBACK_RATE,
) -> DataFrame:
    """One row ``(rate, page_id, used_fallback)``: the explicit rate if given, else
    the parsed rate of the lowest ``page_id`` that did not fall back, else the
    fallback."""
    schema = "rate double, page_id bigint, used_fallback boolean"
    if explicit is not None:
        return spark.createDataFrame([(float(explicit), None, False)], schema)
    if page_rates is None:
        return spark.createDataFrame([(float(fallback), None, True)], schema)
    good = page_rates.filter(~F.col("used_fallback"))
    best = good.agg(F.min_by(F.struct("rate", "page_id"), F.col("page_id")).alias("b"))
    return best.select(
        F.coalesce(F.col("b.rate"), F.lit(float(fallback))).alias("rate"),
        F.col("b.page_id").cast("bigint").alias("page_id"),
        F.col("b.page_id").isNull().alias("used_fallback"),
    )


def save_rate(store: TableStore, chosen: DataFrame, run_key: str | None = None) -> DataFrame:
    """Store ``exchange_rates`` as exactly one ``BRL_USD`` row, replacing earlier content."""
    row = chosen.select(F.lit(CURRENCY_PAIR).alias("currency_pair"), F.col("rate").cast("double"))
    store.write("exchange_rates", row.coalesce(1), run_key=run_key)
    return store.read("exchange_rates")


def lookup_rate(spark: SparkSession, store: TableStore, fallback: float = FALLBACK_RATE) -> DataFrame:
    """One row: the stored ``BRL_USD`` rate, or the fallback when the table is
    missing, empty or has no such row."""
    if not store.exists("exchange_rates"):
        return spark.createDataFrame([(float(fallback),)], "rate double")
    rates = store.read("exchange_rates", schema=EXCHANGE_RATES_SCHEMA)
    return rates.filter(F.col("currency_pair") == CURRENCY_PAIR).agg(
        F.coalesce(F.min("rate"), F.lit(float(fallback))).alias("rate")
    )


def rate_value(rate_row: DataFrame) -> float:
    """The single rate of a one-row rate frame, as a Python float."""
    return float(rate_row.select("rate").first()["rate"])
