import random
from itertools import pairwise

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, lit, spark_partition_id

from tests.llm.made_up_text import split_words, reference_connected_components
from txrisk.llm.components import connected_components
from txrisk.llm.frames import salted_join, with_group_aggregates, with_row_numbers
from txrisk.llm.runtime import SLICE_BYTES, text_slices
from txrisk.llm.words import Words
from txrisk.session import session_settings
from txrisk.sources.tables import create_small_table

NO_AQE_OR_BROADCAST_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
TEXT_FRAGMENTS = st.sampled_from(
    ["a", "B", "b", "É", "é", "\0", " ", "\n", "\x0b", "\xa0", "x" * 7, "y" * 63]
)


@settings(deadline=None)
@given(st.lists(st.none() | st.lists(TEXT_FRAGMENTS).map("".join), min_size=1))
def test_word_hashes_match_iff_words_are_equal(texts):
    words = Words.of(pa.array(texts, pa.string()))
    expected = [word for text in texts for word in split_words(text)]
    hashes = words.hashes().tolist()
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


def test_removing_words_preserves_line_breaks():
    words = Words.of(pa.array(["skipped", "a b c\nd e\nf g"]))
    expected = {
        (0, 1): "b c\nd e\nf g",
        (1, 3): "a\nd e\nf g",
        (3, 5): "a b c\nf g",
        (5, 7): "a b c\nd e",
        (0, 7): "",
    }
    assert {span: words.without(1, [span]) for span in expected} == expected


def test_slices_cover_every_text_once():
    texts = pa.array(["a", None, "b" * 3 * SLICE_BYTES, "", "c" * SLICE_BYTES])
    assert [(row_slice.start, row_slice.stop) for row_slice in text_slices(texts)] == [
        (0, 3),
        (3, 5),
    ]


def test_connected_components_of_chain_and_star_graphs_across_tasks(spark):
    chain = random.Random(1).sample(range(-30, 30), 60)
    edges = [
        *pairwise(chain[:40]),
        *pairwise(chain[40:]),
        *[(500, leaf) for leaf in range(100, 160)],
        (7, 7),
    ]
    edges_df = create_small_table(
        spark, [*edges, *edges[:5], (None, 3)], "a bigint, b bigint"
    )
    labels = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    expected = sorted((node, label) for node, label in labels.items() if node != label)
    assert (
        sorted(map(tuple, connected_components(edges_df, links_per_task=50).collect()))
        == expected
    )


def test_skewed_key_is_distributed_across_partitions(spark):
    df = spark.range(30_000).selectExpr("id", "if(id % 3 = 0, -1, id) AS key")
    with session_settings(spark, NO_AQE_OR_BROADCAST_CONF):
        aggregated_df = with_group_aggregates(df, "key", "id", size=(F.sum, lit(1)))
        joined_df = salted_join(
            df, df.groupBy("key").agg(count("*").alias("size")), "key", "id"
        )
        for result_df in (aggregated_df, joined_df):
            stats = (
                result_df.groupBy(spark_partition_id())
                .agg(count("*"), F.sum("size"))
                .collect()
            )
            assert (
                max(row[1] for row in stats) < 8_000
                and sum(row[2] for row in stats) == 10_000**2 + 20_000
            )


def test_row_numbers_are_contiguous_across_range_partitions(spark):
    with session_settings(spark, NO_AQE_OR_BROADCAST_CONF):
        numbered_df = with_row_numbers(spark.range(1000), [desc("id")])
        assert sorted(map(tuple, numbered_df.collect())) == [
            (n, 999 - n) for n in range(1000)
        ]
