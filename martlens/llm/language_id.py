"""Language of documents and web pages, from several kinds of evidence.

Bayes' rule adds up what is known: how likely the text is in each language (trigrams of
letters), the language that the markup declares, the address's suffix, and how often the
host, its domain and the whole corpus are in that language. The odds of declarations and
suffixes and the host priors are counted over all rows, weighted by what their texts
say. A host's counts are smoothed by its domain's, and those by the corpus's, so a host with
few pages leans on its surroundings. A language "und" with evenly spread letters stands
for text in none of the languages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlens.llm.lineage import stored
from martlens.llm.words import pieces

#: Different texts to learn a language from, at most.
SAMPLE = 4_000
#: Declared codes to consider, those with the most texts first: more than there are two-letter codes.
MOST_CODES = 400
#: A text reads like a language if its trigrams are at most this much less likely (in nats each) than those of the language's own texts.
ALIKE = 0.5
#: A code is a language of its own if at least this part of its text reads like no language with more texts.
LEAST_OWN = 0.2
TABLE = 1 << 16
SMOOTHING = 5.0
UNDETERMINED = "und"
#: Bytes that are letters, lower-cased; all others separate words.
_LETTER = np.full(256, 32, np.uint32)
_LETTER[97:123] = np.arange(97, 123)
_LETTER[65:91] = np.arange(97, 123)
_LETTER[128:] = np.arange(128, 256)


def trigrams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """(hashed letter trigrams, where each text's begin). 0 stands for none; a text has one
    entry at least."""
    raw = [(t or "").encode("utf-8", "replace") for t in texts]
    data = _LETTER[np.frombuffer(b"\n".join([b"", *raw, b"\n\n"]), np.uint8)]
    starts = np.cumsum([0, *(len(r) + 1 for r in raw)])[:-1]
    hashed = ((data[:-2] * np.uint32(0x9E3779B1) + data[1:-1]) * np.uint32(0x85EBCA77) + data[2:]) * np.uint32(0xC2B2AE3D) >> np.uint32(16)
    blank = (data == 32).astype(np.int8)
    hashed[(blank[:-2] + blank[1:-1] + blank[2:]) > 1] = 0
    return hashed.astype(np.int64), starts


def _counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    total: dict[str, np.ndarray] = {}
    for rows in batches:
        for one in pieces(rows["text"]):
            for language, texts in rows.iloc[one].groupby("lang")["text"]:
                found = np.bincount(trigrams(list(texts))[0], minlength=TABLE)
                total[language] = total.get(language, 0) + found
    yield pd.DataFrame({"lang": list(total), "counts": [t.tobytes() for t in total.values()]})


def _own_text(chance: np.ndarray, usual: np.ndarray, codes: list[str]):
    """Per code, how many trigrams its texts have, and how many of them in texts unlike each language before it in ``codes``."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((len(codes), 2), np.int64)
        for rows in batches:
            for code, text in zip(rows["lang"], rows["text"]):
                place, hashed = codes.index(code), trigrams([text])[0]
                hashed = hashed[hashed > 0]
                alike = len(hashed) and any(c[hashed].mean() > u - ALIKE for c, u in zip(chance[:place], usual))
                total[place] += len(hashed), 0 if alike else len(hashed)
        yield pd.DataFrame({"lang": codes, "letters": total[:, 0], "own": total[:, 1]})
    return run


def fit_languages(texts: DataFrame, most: int = SAMPLE) -> tuple[list[str], np.ndarray]:
    """(languages, log-probability of each trigram per language) from ``texts`` (``text``,
    ``lang``).

    Every language that rows declare is known, however rare. A code whose texts read like a more frequent language, as wrong
    markup and second names do, or have no letters, isn't one. A language with up to about ``most``
    different texts learns from all of them, others from about ``most``, those with the lowest hashes."""
    rows = texts.select(F.lower("lang").alias("lang"), "text").filter("text is not null").filter(F.col("lang") != UNDETERMINED)
    hashed = F.xxhash64("text")
    # Languages are counted by hashes alone; texts move only once they are chosen.
    sizes = stored(rows.groupBy("lang").agg(F.approx_count_distinct(hashed).alias("different")).orderBy(F.desc("different"), "lang").limit(MOST_CODES))
    codes = [r["lang"] for r in sorted(sizes.collect(), key=lambda r: (-r["different"], r["lang"]))]
    share = F.lit(most) / F.greatest("different", F.lit(1))
    rows = rows.join(F.broadcast(sizes), "lang").filter(hashed / F.lit(2.0**64) + 0.5 <= share).select("lang", "text").distinct()
    total = np.zeros((len(codes) + 1, TABLE))
    for r in rows.mapInPandas(_counts, "lang string, counts binary").toLocalIterator():
        total[codes.index(r["lang"])] += np.frombuffer(r["counts"], np.int64)
    total[:, 0] = 0
    chance = np.zeros((len(codes) + 1, TABLE), np.float32)
    for row, counts in zip(chance, total, strict=True):
        row[1:] = np.log((counts + 0.1) / (counts + 0.1).sum())[1:]
    usual = np.array([(c * t).sum() / max(t.sum(), 1) for c, t in zip(chance, total)])
    found = rows.mapInPandas(_own_text(chance[:-1], usual, codes), "lang string, letters long, own long")
    found = found.groupBy("lang").agg(F.sum("letters").alias("letters"), F.sum("own").alias("own"))
    languages = sorted(r["lang"] for r in found.filter((F.col("letters") > 0) & (F.col("own") >= F.col("letters") * LEAST_OWN)).collect())
    return [*languages, UNDETERMINED], chance[[*map(codes.index, languages), -1]]


def text_evidence(chance: np.ndarray):
    """A column function from text to its log-likelihood in each language. Neighbouring
    trigrams share letters, so each counts for a third."""
    @F.pandas_udf("array<double>")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            found = []
            for one in pieces(texts, 500_000):
                hashed, starts = trigrams(list(texts.iloc[one]))
                found += list(np.stack([np.add.reduceat(c[hashed].astype(np.float64), starts) for c in chance], axis=1) / 3)
            yield pd.Series(found, dtype=object)
    return score


def _probabilities(logs: np.ndarray) -> np.ndarray:
    raised = np.exp(logs - logs.max(axis=1, keepdims=True))
    return raised / raised.sum(axis=1, keepdims=True)


def _smoothed(counts: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Shares of ``counts``, with ``upper`` standing for ``SMOOTHING`` more rows."""
    return (counts + SMOOTHING * upper) / (counts.sum(axis=1, keepdims=True) + SMOOTHING)


def _fuse(languages: list[str], corpus: np.ndarray):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if not len(rows):
                continue
            none = np.zeros(len(languages))
            counts = {k: np.stack([none if c is None else c for c in rows[f"{k}_counts"]]) for k in ("declared", "suffix", "domain", "host")}
            by_text = np.stack(rows["logs"].to_numpy())
            logs = by_text + np.log(_smoothed(counts["host"], _smoothed(counts["domain"], corpus)))
            for kind in ("declared", "suffix"):
                # P(value | language), up to a factor: the value's share of languages over the corpus's.
                logs += np.log(_smoothed(counts[kind], corpus) / corpus)
            p = _probabilities(logs)
            told = by_text.any(axis=1) | rows["declared"].notna().to_numpy()
            names = np.array(languages, object)
            yield pd.DataFrame({
                "id": rows["id"], "lang": np.where(told, names[p.argmax(axis=1)], UNDETERMINED), "probability": p.max(axis=1),
                "text_lang": np.where(by_text.any(axis=1), names[by_text.argmax(axis=1)], UNDETERMINED)})
    return run


def identify_languages(rows: DataFrame, languages: list[str], chance: np.ndarray) -> DataFrame:
    """(``id``, ``lang``, ``probability``, ``text_lang``) for ``rows`` with ``id``, ``text``, ``declared``,
    ``suffix``, ``host`` and ``domain``; any of these may be null and then says nothing.

    One row per input row. ``text_lang`` is what the text alone says. A text without letters
    leaves it to the other evidence; without a declaration too, ``lang`` is "und"."""
    n = len(languages)
    read = stored(rows.withColumn("logs", text_evidence(chance)("text")).drop("text"))
    said = F.exists("logs", lambda x: x != 0)
    top = F.array_max("logs")
    sure = read.filter(said).withColumn("raised", F.transform("logs", lambda x: F.exp(x - top)))
    sure = sure.withColumn("total", F.aggregate("raised", F.lit(0.0), lambda x, y: x + y))
    shares = [F.coalesce(F.sum(F.col("raised")[i] / F.col("total")), F.lit(0.0)) for i in range(n)]
    everywhere = np.array([sure.agg(F.array(*shares)).first()[0]])
    joined = read
    for kind, keys in {"declared": ["declared"], "suffix": ["suffix"], "domain": ["domain"], "host": ["domain", "host"]}.items():
        counted = sure.dropna(subset=keys).groupBy(*keys).agg(F.array(*shares).alias(f"{kind}_counts"))
        joined = joined.join(counted, keys, "left")
    corpus = _smoothed(everywhere, np.full((1, n), 1 / n))[0]
    return joined.select("id", "declared", "logs", "declared_counts", "suffix_counts", "domain_counts", "host_counts").mapInPandas(
        _fuse(languages, corpus), "id long, lang string, probability double, text_lang string")


def page_evidence(pages: DataFrame) -> DataFrame:
    """What raw web pages (``page_id``, ``url``, ``html``) say about their language."""
    html = F.coalesce("html", F.lit(""))
    text = F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1>|<!--.*?-->|<[^>]*>", " ")
    host = F.lower(F.regexp_extract("url", r"^[a-zA-Z][\w+.-]*://(?:[^/@]*@)?([^/:?#]+)", 1))
    host = F.nullif(host, F.lit(""))
    return pages.select(
        F.col("page_id").alias("id"), text.alias("text"),
        F.nullif(F.lower(F.regexp_extract(html, r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]{2,3})", 1)), F.lit("")).alias("declared"),
        F.substring_index(host, ".", -1).alias("suffix"), host.alias("host"), F.substring_index(host, ".", -2).alias("domain"))


def document_evidence(docs: DataFrame) -> DataFrame:
    """The same for ``documents``: the declared language and, as host, the source."""
    none = F.lit(None).cast("string")
    return docs.select(F.col("doc_id").alias("id"), "text", F.lower("lang").alias("declared"), none.alias("suffix"),
                       F.col("source").cast("string").alias("host"), F.col("source").cast("string").alias("domain"))


def in_known_language(docs: DataFrame) -> DataFrame:
    """``docs`` (``doc_id``, ``text``, ``lang``, ``source`` and any others) without those whose
    language can't be told: texts without letters, and texts unlike any of the languages."""
    evidence = document_evidence(docs)
    languages, chance = fit_languages(docs)
    found = identify_languages(evidence, languages, chance)
    unknown = found.filter((F.col("lang") == UNDETERMINED) | (F.col("text_lang") == UNDETERMINED)).select(F.col("id").alias("doc_id"))
    return docs.join(unknown, "doc_id", "left_anti")
