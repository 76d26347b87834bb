"""Bin rules (break lists), their table representation, and their application to DataFrames.

Rules are configuration: a small table whose size does not grow with the data. They are compiled into column
expressions, so binning and WoE encoding are projections that work on both batch and streaming DataFrames. Only
high-cardinality categorical rules are applied with a join.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, get, lit, when

from txrisk.checks import collect_with_limit, require_columns
from txrisk.functions.values import double_array_literal
from txrisk.operators.intervals import with_intervals
from txrisk.operators.joins import lookup_join
from txrisk.operators.profile import level_counts
from txrisk.sources.storage import materialise
from txrisk.sources.tables import create_small_table

MISSING_BIN = -1
UNLISTED_BIN = -2

NUMERIC, CATEGORY = "numeric", "category"
BASE_RULE_SET = "base"

# Delimiter between the levels of one group in a stored break list.
LEVEL_SEPARATOR = "%,%"

# `level_lists` duplicates the groups as arrays, and is populated only when a level conflicts with the separator.
RULE_SCHEMA = (
    "rule_set string, feature string, kind string, cuts array<double>, level_groups array<string>, "
    "level_lists array<array<string>>"
)
MAX_RULES = 10_000

# Above this many levels, query planning with one literal per level costs more than a join.
_MAX_LITERAL_LEVELS = 1_000

# Weight of evidence (WoE) values, keyed by feature and bin number.
WoeValues = Mapping[str, Mapping[int, float]]


@dataclass(frozen=True)
class BinRule:
    """Binning rule for a single feature.

    A numeric value's bin is the number of ``cuts`` less than or equal to it. A categorical level's bin is the
    index of its group, or ``UNLISTED_BIN`` if it is in no group. Null and NaN map to ``MISSING_BIN``.
    """

    feature: str
    kind: str
    cuts: tuple[float, ...] = ()
    groups: tuple[tuple[str, ...], ...] = ()

    def __post_init__(self):
        if self.kind not in (NUMERIC, CATEGORY):
            raise ValueError(
                f"The rule for {self.feature} has the unknown kind {self.kind!r}"
            )
        if not all(lower < upper for lower, upper in pairwise(self.cuts)):
            raise ValueError(f"The cuts of {self.feature} must be strictly ascending")

    def describe_bins(self) -> dict[int, str]:
        """Return a human-readable label for each bin: a range such as ``[0.0, inf)``, or its levels."""
        if self.kind == NUMERIC:
            descriptions = [
                f"[{lower}, {upper})"
                for lower, upper in pairwise(["-inf", *self.cuts, "inf"])
            ]
        else:
            descriptions = [LEVEL_SEPARATOR.join(group) for group in self.groups]
        return {
            UNLISTED_BIN: "unlisted",
            MISSING_BIN: "missing",
            **dict(enumerate(descriptions)),
        }


def _parse_level_groups(level_groups: Iterable[str]) -> tuple[tuple[str, ...], ...]:
    return tuple(tuple(group.split(LEVEL_SEPARATOR)) for group in level_groups)


def rules_to_table(
    spark: SparkSession, rules: Iterable[BinRule], rule_set: str = BASE_RULE_SET
) -> DataFrame:
    """Serialise rules to a DataFrame with one row per feature."""
    rows = []
    for rule in rules:
        level_groups = [LEVEL_SEPARATOR.join(group) for group in rule.groups]
        level_lists = (
            None if _parse_level_groups(level_groups) == rule.groups else rule.groups
        )
        rows.append(
            (rule_set, rule.feature, rule.kind, rule.cuts, level_groups, level_lists)
        )
    return create_small_table(spark, rows, RULE_SCHEMA)


def rules_from_table(
    rules_df: DataFrame, features: Sequence[str] | None = None
) -> list[BinRule]:
    """Load the rules for ``features`` (all by default) from a rules table with one row per feature."""
    rules = {}
    for row in collect_with_limit(rules_df, MAX_RULES, "bin rules"):
        if row.feature in rules:
            raise ValueError(f"There is more than one bin rule for {row.feature}")
        level_lists = row.asDict().get("level_lists")
        groups = (
            tuple(map(tuple, level_lists))
            if level_lists
            else _parse_level_groups(row.level_groups)
        )
        rules[row.feature] = BinRule(row.feature, row.kind, tuple(row.cuts), groups)

    features = sorted(rules) if features is None else features
    missing_features = [feature for feature in features if feature not in rules]
    if missing_features:
        raise ValueError(f"There is no bin rule for: {', '.join(missing_features)}")
    return [rules[feature] for feature in features]


def rule_set(rules_df: DataFrame, rule_set: str = BASE_RULE_SET) -> DataFrame:
    """Filter the rules table to a single rule set."""
    return rules_df.filter(col("rule_set") == rule_set)


def select_active_rules(rules_df: DataFrame) -> DataFrame:
    """Return the rules flagged ``in_force`` in any rule set, plus the base rules where that flag is unset."""
    in_force = col("in_force") if "in_force" in rules_df.columns else lit(None)
    return rules_df.filter(coalesce(in_force, col("rule_set") == BASE_RULE_SET))


def merge_rules(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Upsert rules by feature, replacing each matched rule entirely, and flag the result ``in_force``."""
    merged_df = existing_df.join(updates_df, "feature", "left_anti").unionByName(
        updates_df, allowMissingColumns=True
    )
    return merged_df.withColumn("in_force", lit(True))


def apply_revision(rules_df: DataFrame, revision: str) -> DataFrame:
    """Upsert the rule set named ``revision`` into the table's active rules."""
    return merge_rules(select_active_rules(rules_df), rule_set(rules_df, revision))


def with_bins(df: DataFrame, rules: Sequence[BinRule]) -> DataFrame:
    """Add a non-null ``<feature>_bin`` column for each rule."""
    require_columns(df, [rule.feature for rule in rules])
    binned_df = with_intervals(
        df, {rule.feature: rule.cuts for rule in rules if rule.kind == NUMERIC}, "_bin"
    )
    for rule in filter(_requires_lookup_join, rules):
        lookup_df = materialise(
            explode_level_groups(df.sparkSession, [rule]).toDF(
                "feature", "_level", f"{rule.feature}_bin"
            )
        )
        keyed_df = binned_df.drop(f"{rule.feature}_bin").withColumn(
            "_level", col(rule.feature).cast("string")
        )
        join_fn = DataFrame.join if df.isStreaming else lookup_join
        binned_df = join_fn(
            keyed_df, lookup_df.drop("feature"), ["_level"], "left"
        ).drop("_level")
    return binned_df.withColumns(
        {f"{rule.feature}_bin": _bin_no_expr(rule) for rule in rules}
    )


def _requires_lookup_join(rule: BinRule) -> bool:
    return sum(map(len, rule.groups)) > _MAX_LITERAL_LEVELS


def _bin_no_expr(rule: BinRule) -> Column:
    if rule.kind == NUMERIC:
        return coalesce(f"{rule.feature}_bin", lit(MISSING_BIN))
    level = col(rule.feature).cast("string")
    bin_no = when(level.isNull(), MISSING_BIN)
    if _requires_lookup_join(rule):
        return coalesce(bin_no, f"{rule.feature}_bin", lit(UNLISTED_BIN))
    for index, group in enumerate(rule.groups):
        bin_no = bin_no.when(level.isin(list(group)), index)
    return bin_no.otherwise(UNLISTED_BIN)


def with_woe(df: DataFrame, rules: Sequence[BinRule], woe: WoeValues) -> DataFrame:
    """Add ``<feature>_woe`` for each rule: the WoE of the row's bin, or 0 (neutral) if the bin has none."""
    woe_columns = {}
    for rule in rules:
        woe_by_bin = woe.get(rule.feature, {})
        weights = [
            woe_by_bin.get(bin_no, 0.0)
            for bin_no in range(UNLISTED_BIN, max(woe_by_bin, default=0) + 1)
        ]
        weight = get(
            double_array_literal(weights), col(f"{rule.feature}_bin") - UNLISTED_BIN
        )
        woe_columns[f"{rule.feature}_woe"] = coalesce(weight, lit(0.0))
    return (
        with_bins(df, rules)
        .withColumns(woe_columns)
        .drop(*[f"{rule.feature}_bin" for rule in rules])
    )


def with_bin_descriptions(bins_df: DataFrame, rules: Iterable[BinRule]) -> DataFrame:
    """Add ``description`` to a DataFrame with one row per ``feature`` and ``bin_no``."""
    rows = [
        (rule.feature, *entry)
        for rule in rules
        for entry in rule.describe_bins().items()
    ]
    descriptions_df = create_small_table(
        bins_df.sparkSession, rows, "feature string, bin_no int, description string"
    )
    return bins_df.join(descriptions_df, ["feature", "bin_no"], "left")


def explode_level_groups(spark: SparkSession, rules: Iterable[BinRule]) -> DataFrame:
    """Expand category groups into (feature, level_name, bin_no) rows."""
    rows = [
        (rule.feature, level, bin_no)
        for rule in rules
        for bin_no, group in enumerate(rule.groups)
        for level in group
    ]
    return create_small_table(
        spark, rows, "feature string, level_name string, bin_no int"
    )


def rule_coverage(df: DataFrame, rules: Sequence[BinRule]) -> DataFrame:
    """Return the bin and row count (possibly 0) of every level found in the categorical rules or the data."""
    observed_df = level_counts(df, [rule.feature for rule in rules]).withColumnRenamed(
        "column_name", "feature"
    )
    coverage_df = explode_level_groups(df.sparkSession, rules).join(
        observed_df, ["feature", "level_name"], "full"
    )
    return coverage_df.fillna({"bin_no": UNLISTED_BIN, "row_count": 0})
