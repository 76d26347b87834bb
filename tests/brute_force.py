"""Brute-force Python reference implementations of the fitting steps, used to verify the distributed versions."""

import math
import statistics
from bisect import bisect_right
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pandas as pd

from txrisk.schema import CATEGORICALS, MEASURES


def count_by_value(rows, feature, label) -> dict:
    """Return (row count, event count) for each feature value."""
    counts = Counter(row[feature] for row in rows)
    events = Counter(row[feature] for row in rows if row[label])
    return {value: (count, events[value]) for value, count in counts.items()}


def shares(bins) -> list[tuple[float, float]]:
    goods = [(n - e) or 0.9 for n, e in bins]
    bads = [e or 0.9 for _, e in bins]
    return [(good / sum(goods), bad / sum(bads)) for good, bad in zip(goods, bads)]


def info_value(bins) -> float:
    return sum((p - q) * math.log(p / q) for p, q in shares(bins))


def fit_monotonic_bins(
    counts: dict, sign=1, min_rows=50, min_events=10, max_p=0.35
) -> list[tuple]:
    """Fit bins with a monotonic event rate and return (lower bound, row count, event count) for each."""
    bins = sorted(
        (value, *count) for value, count in counts.items() if value is not None
    )

    def merge_with_next(index):
        (value, n1, e1), (_, n2, e2) = bins[index : index + 2]
        bins[index : index + 2] = [(value, n1 + n2, e1 + e2)]

    def penalized_p_value(left, right):
        (_, n1, e1), (_, n2, e2) = left, right
        r1, r2 = e1 / n1, e2 / n2
        pooled_var = (
            (n1 * r1 * (1 - r1) + n2 * r2 * (1 - r2)) / (n1 + n2 - 2)
            if n1 + n2 > 2
            else 0
        )
        p = (
            math.erfc(
                abs(r1 - r2) / math.sqrt(pooled_var * (1 / n1 + 1 / n2)) / math.sqrt(2)
            )
            / 2
            if pooled_var
            else 0
        )
        return p + (min(n1, n2) < min_rows or min(e1, e2) < min_events)

    index = 0
    while index < len(bins) - 1:
        left_rate, right_rate = (
            Fraction(n_events, n_rows)
            for _, n_rows, n_events in bins[index : index + 2]
        )
        if sign * (right_rate - left_rate) > 0:
            index += 1
        else:
            merge_with_next(index)
            index = max(index - 1, 0)
    while (p_values := [penalized_p_value(*pair) for pair in pairwise(bins)]) and max(
        p_values
    ) > max_p:
        merge_with_next(p_values.index(max(p_values)))
    return bins


def fit_best_monotonic_bins(counts: dict) -> tuple[str, list[tuple], float]:
    fits = [
        (trend, fit_monotonic_bins(counts, sign))
        for trend, sign in (("increasing", 1), ("decreasing", -1))
    ]
    scored_fits = [
        (trend, bins, info_value([bin_stats[1:] for bin_stats in bins]))
        for trend, bins in fits
    ]
    return max(scored_fits, key=lambda fit: round(fit[2], 9))


def level_groups(
    counts: dict, min_share=Fraction(1, 20), min_gain=0.1, max_groups=8
) -> dict:
    """Map each categorical level to a group index, splitting greedily by information value."""
    levels = sorted(
        counts.keys() - {None},
        key=lambda level: (Fraction(*counts[level][::-1]), level),
    )
    total_rows = sum(n_rows for n_rows, _ in counts.values())
    null_counts = [counts[None]] if None in counts else []

    def count_by_group(cuts):
        spans = [
            levels[start:end]
            for start, end in pairwise([0, *sorted(cuts), len(levels)])
        ]
        return [
            tuple(sum(counts[level][field] for level in span) for field in (0, 1))
            for span in spans
        ]

    cuts, current_iv = [], None
    while len(cuts) + 1 < max_groups:
        candidates = [
            (round(info_value(count_by_group([*cuts, cut]) + null_counts), 9), -cut)
            for cut in range(1, len(levels))
            if cut not in cuts
            and all(
                n_rows >= min_share * total_rows
                for n_rows, _ in count_by_group([*cuts, cut])
            )
        ]
        if not candidates or (
            cuts and not current_iv < max(candidates)[0] >= current_iv * (1 + min_gain)
        ):
            break
        current_iv = max(candidates)[0]
        cuts.append(-max(candidates)[1])
    return {
        level: bisect_right(sorted(cuts), position)
        for position, level in enumerate(levels)
    }


def fit_binning(rows, feature, label, auto=False):
    """Fit bins on the rows and return a function that maps a value to its bin."""
    counts = count_by_value(rows, feature, label)
    if feature in CATEGORICALS:
        groups = level_groups(counts)
        return lambda value: -1 if value is None else groups.get(value, -2)
    cuts = [
        bin_stats[0]
        for bin_stats in (
            fit_best_monotonic_bins(counts)[1] if auto else fit_monotonic_bins(counts)
        )
    ][1:]
    return lambda value: -1 if value is None else bisect_right(cuts, value)


def fit_woe_encoding(rows, feature, label, assign_bin):
    """Fit a weight of evidence (WoE) encoding and return the encoding function and the information value."""
    bins = count_by_value(
        [{"bin": assign_bin(row[feature]), label: row[label]} for row in rows],
        "bin",
        label,
    )
    woe = {
        bin_no: math.log(p / q)
        for bin_no, (p, q) in zip(bins, shares(bins.values()))
        if bin_no != -2
    }
    return (lambda value: woe.get(assign_bin(value), 0.0)), info_value(bins.values())


def recode_pricing_strategy(row: dict) -> dict:
    code = row["pricing_strategy"]
    return row | {
        "pricing_strategy": (
            None
            if code is None
            else f"strat{code}" if code in (0, 1, 2, 4) else str(code)
        )
    }


def label_customers(rows) -> dict[str, dict]:
    """Compute recency, frequency, monetary value, stability, risk score and proxy label for each customer."""
    rows_by_customer = defaultdict(list)
    for row in rows:
        rows_by_customer[row["customer_id"]].append(row)

    def max_timestamp(transactions):
        return max(
            filter(None, (row["transaction_start_time"] for row in transactions)),
            default=None,
        )

    as_of, customers = max_timestamp(rows), {}
    for customer_id in rows_by_customer.keys() - {None}:
        amounts = [
            row["amount"]
            for row in rows_by_customer[customer_id]
            if row["amount"] is not None
        ]
        customers[customer_id] = {
            "recency": max_timestamp(rows_by_customer[customer_id])
            and (as_of - max_timestamp(rows_by_customer[customer_id])).days,
            "frequency": sum(
                row["transaction_id"] is not None
                for row in rows_by_customer[customer_id]
            ),
            "monetary": round(math.fsum(amounts), 6),
            "stability": (
                round(statistics.stdev(amounts), 6) if len(amounts) > 1 else 0.0
            ),
        }
    measures_df = pd.DataFrame.from_dict(customers, "index", float, list(MEASURES))
    scores = sum(
        measures_df[measure].rank(ascending=measure == "recency")
        for measure in MEASURES
    )
    median = scores.dropna().median()
    for customer_id, score in scores.items():
        customers[customer_id] |= {
            "risk_score": None if math.isnan(score) else score,
            "risk_label": int(score > median),
        }
    return customers


def label_rows(rows) -> list[dict]:
    customers = label_customers(rows)
    return [
        recode_pricing_strategy(row) | customers[row["customer_id"]]
        for row in rows
        if row["customer_id"] is not None
    ]


def auc(labels, scores) -> float:
    labels = np.array(labels)
    ranks = pd.Series(scores).rank().to_numpy()
    n_positive = labels.sum()
    return (ranks[labels == 1].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * (len(labels) - n_positive)
    )


def ks(labels, scores) -> float:
    labels, scores = np.array(labels), np.array(scores)
    bad_cdf, good_cdf = (
        np.searchsorted(np.sort(scores[labels == k]), scores) / (labels == k).sum()
        for k in (1, 0)
    )
    return np.abs(bad_cdf - good_cdf).max()


def l1_objective(
    x: np.ndarray, y: np.ndarray, weights: np.ndarray, loss_weight=0.9
) -> float:
    """Compute the L1-regularized logistic loss. ``weights[0]`` is the intercept."""
    logits = weights[0] + x @ weights[1:]
    return (
        np.abs(weights[1:]).sum()
        + loss_weight * (np.logaddexp(0, logits) - y * logits).sum()
    )


def minimize_l1_objective(x: np.ndarray, y: np.ndarray, loss_weight=0.9) -> float:
    """Return the minimum of ``l1_objective``, using damped Newton steps solved by coordinate descent."""
    x = x - x.mean(axis=0)
    design, weights = np.c_[np.ones(len(x)), x], np.zeros(x.shape[1] + 1)
    for _ in range(60):
        p = np.exp(-np.logaddexp(0, -design @ weights))
        gradient = loss_weight * design.T @ (p - y)
        hessian = loss_weight * (design.T * p * (1 - p)) @ design
        new_weights = weights.copy()
        for j in list(np.flatnonzero(hessian.diagonal() > 1e-12)) * 300:
            linear_term = (
                hessian[j, j] * new_weights[j]
                - gradient[j]
                - hessian[j] @ (new_weights - weights)
            )
            new_weights[j] = (
                np.sign(linear_term)
                * max(abs(linear_term) - (j > 0), 0)
                / hessian[j, j]
            )
        candidates = [
            weights + (new_weights - weights) / 2**halvings for halvings in range(12)
        ]
        weights = min(
            candidates, key=lambda candidate: l1_objective(x, y, candidate, loss_weight)
        )
    return l1_objective(x, y, weights, loss_weight)
