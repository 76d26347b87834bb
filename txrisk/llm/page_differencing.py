"""Extract the main text of web pages by removing lines shared with neighbouring pages on the same host.

Pages are sorted by path within each host. Each page is aligned with its neighbours by longest common subsequence
(LCS), and the shared lines are removed as the site template. Differencing can't detect menus and adverts that vary
between pages, so boilerplate that can be identified from the markup is removed first.

Page comparison shuffles only line hashes. The HTML is parsed a second time to avoid storing the extracted text.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import compress
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    col,
    collect_list,
    count,
    explode,
    expr,
    get,
    lit,
    lower,
    regexp_extract,
    reverse,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from txrisk.llm.frames import (
    unpack_columns,
    pack_columns,
    with_struct_fields,
    with_row_numbers,
)
from txrisk.llm.html_lines import extract_page_lines
from txrisk.llm.runtime import multi_step, text_udf
from txrisk.operators.joins import lookup_join
from txrisk.session import get_target_parallelism
from txrisk.sources.storage import materialise

# Number of neighbours to compare on each side of a page, excluding near duplicates.
_NEIGHBOURS = 4

# Multiplier applied to the search radius on each round while near duplicates leave a page with too few neighbours.
_SEARCH_GROWTH_FACTOR = 8

# Without article markup, a line is removed if it appears in a majority of this many nearest neighbours.
_VOTING_NEIGHBOURS = 3

# A neighbour sharing at least this fraction of a page's text is a near duplicate and can't identify the template.
_DUPLICATE_THRESHOLD = 0.9

# Each host is partitioned into blocks of this many pages to spread large hosts across tasks.
PAGES_PER_BLOCK = 128

_URL_PATTERN = (
    r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:(?=//))?(?://)?(?:[^/?#@]*@)?([^/?#]*)([^#]*)"
)
_LINE_DTYPE = np.dtype([("hash", "<u8"), ("size", "<u4")])


def extract_main_text(
    pages: DataFrame, pages_per_block: int = PAGES_PER_BLOCK
) -> DataFrame:
    """Replace ``html`` with ``text``, the article's blocks joined by newlines. Requires a ``url`` column.

    Also adds ``n_template_lines``, the number of lines removed by differencing. Inside ``<article>``, a line is
    removed only if all neighbours (at least four) share it, since articles may share a sentence by chance.

    Null or empty HTML produces empty text. Pages with no host or no neighbours are cleaned using markup only.
    Duplicate rows get the same result, and near-duplicate pages never cause each other's text to be removed.
    """
    spark = pages.sparkSession
    digest = xxhash64("html").alias("digest")
    templates = _find_template_lines(
        pages.select("url", digest, "html"), pages_per_block
    )

    parse_udf = text_udf(
        spark,
        lambda html: [extract_page_lines(page)[0] for page in html.to_pylist()],
        "array<string>",
    )
    packed = pack_columns(pages, "url", digest, "html").withColumn(
        "_row", col("_row").dropFields("html")
    )
    parsed = packed.withColumn("lines", parse_udf("html")).drop("html")
    joined = lookup_join(
        parsed,
        templates.drop("row_count"),
        ["url", "digest"],
        "left",
        key_counts=templates,
    )
    content_lines = F.filter(
        "lines", lambda _, line_no: ~get("is_template", line_no).eqNullSafe(True)
    )
    return unpack_columns(
        joined.withColumn("kept", content_lines),
        text=array_join("kept", "\n"),
        n_template_lines=size("lines") - size("kept"),
    )


@multi_step
def _find_template_lines(pages: DataFrame, pages_per_block: int) -> DataFrame:
    """Return per-line ``is_template`` flags and a row count for each distinct page that has template lines."""
    spark = pages.sparkSession
    outline_udf = text_udf(
        spark, _compute_outlines, "outline binary, is_article boolean"
    )
    host = lower(regexp_extract("url", _URL_PATTERN, 1))
    path = regexp_extract("url", _URL_PATTERN, 2)
    outlined = with_struct_fields(pages.filter(host != ""), outline_udf("html")).filter(
        "length(outline) > 0"
    )
    distinct = outlined.groupBy("url", "digest", "outline", "is_article").agg(
        count("*").alias("row_count")
    )
    host_pages = materialise(distinct.withColumns({"host": host, "path": path}))

    # Deduplicate pages with identical lines within a host, keeping the first in path order.
    grouped = host_pages.groupBy("host", "outline", "is_article")
    deduped = grouped.agg(
        F.min(struct("path", "url", "digest")).alias("first"),
        count("*").alias("row_count"),
    )
    deduped = materialise(
        deduped.select("host", "outline", "is_article", "row_count", "first.*")
    )
    numbered = with_row_numbers(deduped, ["host", "path", "url", "digest"]).drop(
        "url", "digest"
    )

    flags = materialise(
        _compare_with_neighbours(numbered, pages_per_block).filter(
            array_contains("is_template", True)
        )
    )
    flagged = lookup_join(
        host_pages,
        flags.drop("row_count"),
        ["host", "outline", "is_article"],
        key_counts=flags,
    )
    return flagged.select("url", "digest", "row_count", "is_template")


def _compare_with_neighbours(numbered: DataFrame, pages_per_block: int) -> DataFrame:
    """Compute ``is_template`` flags for numbered pages from the nearest non-duplicate neighbours on each side."""
    # Replicate pages at a block boundary into the adjacent block, where they serve only as neighbours.
    first, current, last = (
        expr(f"(row_no + {offset}) DIV {pages_per_block}")
        for offset in (-_NEIGHBOURS, 0, _NEIGHBOURS)
    )
    block_window = Window.partitionBy("host", "block").orderBy("row_no")
    page = struct("path", "outline")
    paired = numbered.withColumn("block", explode(sequence(first, last))).withColumns(
        {
            "before": reverse(
                collect_list(page).over(block_window.rowsBetween(-_NEIGHBOURS, -1))
            ),
            "after": collect_list(page).over(block_window.rowsBetween(1, _NEIGHBOURS)),
        }
    )
    paired = paired.filter(col("block") == current).withColumns(
        {f"more_{side}": size(side) == _NEIGHBOURS for side in ("before", "after")}
    )
    flag_udf = text_udf(
        numbered.sparkSession, _flag_template_lines_batch, "array<boolean>"
    )
    is_template = flag_udf(
        "outline", "is_article", "path", "before", "after", "more_before", "more_after"
    )
    results, radius = [], _NEIGHBOURS
    while True:
        compared = paired.select(*numbered.columns, is_template.alias("is_template"))
        results.append(
            materialise(
                compared.filter(
                    "is_template IS NULL OR array_contains(is_template, true)"
                )
            )
        )
        unresolved = results[-1].filter("is_template IS NULL").drop("is_template")
        if unresolved.isEmpty():
            return reduce(DataFrame.union, results).drop("path", "row_no")
        radius *= _SEARCH_GROWTH_FACTOR
        paired = _with_neighbours_within(radius, unresolved, numbered)


def _with_neighbours_within(
    radius: int, pages: DataFrame, numbered: DataFrame
) -> DataFrame:
    """Add the nearest non-duplicate neighbours within ``radius``, and flag whether the host may have more beyond it."""
    spark, offset = pages.sparkSession, col("step")
    offsets = explode(sequence(lit(-radius), lit(radius))).alias("step")
    exploded = pages.repartition(get_target_parallelism(spark), "row_no").select(
        "host", "row_no", "outline", offsets
    )
    candidates = numbered.select(
        "host", col("row_no").alias("other_no"), struct("path", "outline").alias("page")
    )
    pairs = exploded.withColumn("other_no", col("row_no") + offset).join(
        candidates, ["host", "other_no"]
    )
    flagged = pairs.withColumn(
        "is_copy",
        text_udf(spark, _are_near_duplicates, "boolean")("outline", "page.outline"),
    )

    agg_exprs = []
    for side, distance in (("before", -offset), ("after", offset)):
        non_duplicates = collect_list(
            when((distance > 0) & ~col("is_copy"), struct(distance, "page"))
        )
        agg_exprs.append(
            F.slice(sort_array(non_duplicates), 1, _NEIGHBOURS)["page"].alias(side)
        )
        agg_exprs.append((F.max(distance) == radius).alias(f"more_{side}"))
    return pages.join(flagged.groupBy("row_no").agg(*agg_exprs), "row_no")


def _compute_outlines(html: pa.Array) -> dict:
    pages = [extract_page_lines(page) for page in html.to_pylist()]
    outlines = (
        [(xxhash.xxh3_64_intdigest(line.encode()), len(line)) for line in lines]
        for lines, _ in pages
    )
    return {
        "outline": [np.array(outline, _LINE_DTYPE).tobytes() for outline in outlines],
        "is_article": [is_article for _, is_article in pages],
    }


def _flag_template_lines_batch(*columns: pa.Array) -> list[np.ndarray | None]:
    return [
        _flag_template_lines(*page)
        for page in zip(*(column.to_pylist() for column in columns))
    ]


def _are_near_duplicates(outlines: pa.Array, others: pa.Array) -> list[bool]:
    return [
        _find_shared_lines(outline, other) is None
        for outline, other in zip(outlines.to_pylist(), others.to_pylist())
    ]


def _find_shared_lines(outline: bytes, other_outline: bytes) -> np.ndarray | None:
    """Return a mask of the lines shared with another page, or None if that page is a near duplicate."""
    lines = np.frombuffer(outline, _LINE_DTYPE)
    shared = lcs_mask(
        lines["hash"].tolist(),
        np.frombuffer(other_outline, _LINE_DTYPE)["hash"].tolist(),
    )
    return (
        shared
        if lines["size"][shared].sum() < _DUPLICATE_THRESHOLD * lines["size"].sum()
        else None
    )


def _flag_template_lines(
    outline: bytes,
    is_article: bool,
    path: str,
    before: list[dict],
    after: list[dict],
    *has_more_flags: bool,
) -> np.ndarray | None:
    """Flag the lines a page shares with its neighbours, ranking neighbours by longest common path prefix.

    Returns None if near duplicates leave too few neighbours on one side and ``has_more_flags`` indicates that
    there may be more pages on that side.
    """
    lines = np.frombuffer(outline, _LINE_DTYPE)
    ranked, needs_more_neighbours = [], False
    for neighbours, has_more in zip((before, after), has_more_flags):
        distance = 0
        for neighbour in neighbours:
            if (shared := _find_shared_lines(outline, neighbour["outline"])) is None:
                continue
            if is_article and not shared.any():
                return shared
            ranked.append(
                (-len(commonprefix([path, neighbour["path"]])), distance, shared)
            )
            distance += 1
        needs_more_neighbours |= has_more and distance < _NEIGHBOURS
    votes = [shared for _, _, shared in sorted(ranked, key=lambda vote: vote[:2])]
    # Articles need a unanimous vote, so a wider search can't flag a line that a current neighbour lacks.
    if needs_more_neighbours and (not is_article or np.all(votes, axis=0).any()):
        return None
    if len(votes) < (_NEIGHBOURS if is_article else 1):
        return np.zeros(len(lines), bool)
    return (
        np.all(votes, axis=0)
        if is_article
        else np.mean(votes[:_VOTING_NEIGHBOURS], axis=0) > 0.5
    )


def lcs_mask(left: Sequence[int], right: Sequence[int]) -> np.ndarray:
    """Return a mask of the elements of ``left`` that form a longest common subsequence with ``right``."""
    mask = np.zeros(len(left), bool)
    if common := set(left).intersection(right):
        indices = list(compress(range(len(left)), map(common.__contains__, left)))
        left_common = [left[index] for index in indices]
        right_common = [line for line in right if line in common]
        mask[indices] = _hirschberg_align(
            np.array(left_common, np.uint64), np.array(right_common, np.uint64)
        )
    return mask


def _hirschberg_align(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the LCS mask of ``left`` in linear space using Hirschberg's (1975) algorithm."""
    if len(left) <= 1 or not len(right):
        return (left[:, None] == right).any(axis=1)
    if np.array_equal(left, right):
        return np.ones(len(left), bool)
    head, tail = np.split(left, [len(left) // 2])
    split = np.argmax(
        _lcs_prefix_lengths(head, right)
        + _lcs_prefix_lengths(tail[::-1], right[::-1])[::-1]
    )
    return np.concatenate(
        [_hirschberg_align(head, right[:split]), _hirschberg_align(tail, right[split:])]
    )


def _lcs_prefix_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the LCS length between ``left`` and each prefix of ``right``."""
    lengths = np.zeros(len(right) + 1, np.int32)
    for line in left:
        lengths[1:] = np.maximum.accumulate(
            np.maximum(lengths[1:], lengths[:-1] + (right == line))
        )
    return lengths
