from txrisk.operators.rfms import label_customers
from txrisk.queries.inputs import read_history
from txrisk.sources.storage import list_names, scratch_scope


def test_labelling_retains_only_scores_and_cleans_up_on_scope_exit(spark, small_dir):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    initial_entries = set(list_names(spark, checkpoint_dir))
    with scratch_scope():
        labelled_df = label_customers(read_history(spark, small_dir))
        assert len(set(list_names(spark, checkpoint_dir)) - initial_entries) == 1
        assert labelled_df.filter("risk_label = 1").count() > 0
    assert set(list_names(spark, checkpoint_dir)) == initial_entries
