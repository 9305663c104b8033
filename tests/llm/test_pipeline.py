from pyspark.sql import functions as F

import corpus_pipeline
from seastate.sources.tables import Tables


def test_stages_keep_columns_and_their_decisions(spark, medium):
    docs = Tables(spark, medium).documents
    columns, kept = docs.columns, []
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.publish_new(spark, "test", stage(spark, docs, medium))
        kept.append(docs.count())
        assert name == corpus_pipeline.STAGES[-1][0] or docs.columns == columns
    assert kept[0] > kept[1] > kept[2] > 0 and kept[3] == kept[4]
    assert docs.filter(F.size("ids") == 0).isEmpty()


def test_odd_tables(spark, odd):
    assert corpus_pipeline.run(spark, odd).count() > 0
