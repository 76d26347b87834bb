"""Profile a transaction table in one run and publish the results."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from txrisk.checks import require_columns
from txrisk.operators.distributions import Distributions
from txrisk.operators.profile import column_overview, level_counts, missing_cells
from txrisk.schema import MONEY_COLUMNS, PROFILED_CATEGORICALS
from txrisk.session import run_concurrently
from txrisk.sources.storage import scratch_scope
from txrisk.sources.tables import read_transactions, write_table

_OVERVIEW_ITEMS = {"rows": "row_count", "missing": "missing_count"}
_SUMMARY_ITEMS = {
    "min": "min_value",
    "max": "max_value",
    "range": "value_range",
    "mean": "mean_value",
    "median": "median_value",
    "mode": "mode_value",
    "std": "std_value",
    "variance": "variance_value",
    "iqr": "iqr",
    "skewness": "skewness",
    "kurtosis": "kurtosis",
}


@scratch_scope()
def publish_profile(spark: SparkSession, transactions: str, output: str) -> DataFrame:
    """Profile the transactions: row counts, missing values, summary statistics, distributions and outliers.

    Overwrites three tables in ``output``: ``overview`` (with each column's type), ``box_stats`` (quartiles and
    whiskers) and ``report``, which is returned and has one ``figure`` per section, column and item.
    """
    txn_df = read_transactions(spark, transactions)
    require_columns(txn_df, [*MONEY_COLUMNS, *PROFILED_CATEGORICALS])
    column_stats_df = column_overview(txn_df).join(missing_cells(txn_df), "column_name")
    distributions, overview_df = run_concurrently(
        spark,
        lambda: Distributions.of(txn_df),
        lambda: write_table(column_stats_df, output, "overview"),
    )
    box_stats_df = write_table(distributions.box_stats(), output, "box_stats")

    sections = {
        "overview": _unpivot_column_stats(overview_df, _OVERVIEW_ITEMS),
        "summary": _unpivot_column_stats(distributions.summary(), _SUMMARY_ITEMS),
        "histogram": _counts_to_items(distributions.histograms(), "bin_no"),
        "outliers": _unpivot_column_stats(box_stats_df, {"rows": "outlier_count"}),
        "levels": _counts_to_items(level_counts(txn_df), "level_name"),
    }
    section_dfs = [
        df.select(lit(section).alias("section"), "*")
        for section, df in sections.items()
    ]
    return write_table(reduce(DataFrame.unionByName, section_dfs), output, "report")


def _unpivot_column_stats(
    stats_df: DataFrame, item_columns: dict[str, str]
) -> DataFrame:
    value_columns = [
        col(column).cast("double").alias(item) for item, column in item_columns.items()
    ]
    return stats_df.select("column_name", *value_columns).unpivot(
        "column_name", list(item_columns), "item", "figure"
    )


def _counts_to_items(counts_df: DataFrame, item_column: str) -> DataFrame:
    return counts_df.selectExpr(
        "column_name", f"string({item_column}) AS item", "double(row_count) AS figure"
    )
