"""All eight dashboard reports from one master, with the dashboard's filters.

The year filter applies to the monthly revenue and delivery reports only; the
category report is the dashboard slice (first ``n`` of the top twenty, keeping
the top-twenty shares). The other reports ignore both.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlens.operators import reports
from martlens.sources.store import TableStore

REPORT_NAMES: tuple[str, ...] = (
    "kpi_summary",
    "monthly_revenue",
    "top_categories",
    "revenue_by_state",
    "payment_breakdown",
    "delivery_performance",
    "review_distribution",
    "late_vs_review",
)


def report_bundle(master: DataFrame, year: int | None = None, slice_n: int = 10) -> dict[str, DataFrame]:
    """The eight reports over ``master``, keyed by name."""
    return {
        "kpi_summary": reports.kpi_summary(master),
        "monthly_revenue": reports.monthly_revenue(master, year),
        "top_categories": reports.category_slice(master, slice_n),
        "revenue_by_state": reports.revenue_by_state(master),
        "payment_breakdown": reports.payment_breakdown(master),
        "delivery_performance": reports.delivery_performance(master, year),
        "review_distribution": reports.review_distribution(master),
        "late_vs_review": reports.late_vs_review(master),
    }


def store_reports(store: TableStore, bundle: dict[str, DataFrame], prefix: str = "report_") -> dict[str, DataFrame]:
    """Store each report under its name and return the stored copies. The
    reports are small and independent, so several are written at once."""
    store.tables()  # load the commit log once before writing in parallel

    def save(item: tuple[str, DataFrame]) -> tuple[str, DataFrame]:
        name, df = item
        store.write(prefix + name, df.coalesce(1))
        return name, store.read(prefix + name)

    with ThreadPoolExecutor(max_workers=4) as pool:
        return dict(pool.map(save, bundle.items()))


def bundle_summary(bundle: dict[str, DataFrame]) -> DataFrame:
    """One row per report: its name and how many rows it returns."""
    parts = [
        df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(name).alias("report"), "row_count"
        )
        for name, df in bundle.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def report_figures(bundle: dict[str, DataFrame]) -> DataFrame:
    """Every figure of the reports as one row: ``report``, ``label`` (the row's first column as text),
    ``measure`` (a further numeric column) and ``value``. The headline figures have the label ``all``."""
    parts = []
    for name, df in bundle.items():
        label, rest = (F.lit("all"), df.dtypes) if name == "kpi_summary" else (F.col(df.columns[0]).cast("string"), df.dtypes[1:])
        figures = F.array(*(F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value"))
                            for c, kind in rest if kind in ("bigint", "double")))
        parts.append(df.select(F.lit(name).alias("report"), label.alias("label"), F.inline(figures)))
    return reduce(DataFrame.unionByName, parts)
