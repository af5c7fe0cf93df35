import os

import corpus_pipeline
from tests.conftest import data_root


def test_stages_keep_the_columns_and_what_they_should(spark, odd_documents):
    folder = os.path.join(data_root(), "sf0.001")
    docs = odd_documents
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        docs = kept.checkpoint()
        assert stage(spark, docs.limit(0), folder).count() == 0
    assert {r.doc_id for r in docs.collect()} <= {r.doc_id for r in odd_documents.collect()}
    assert corpus_pipeline.STAGES[-1][1](spark, docs, folder).count() == docs.count()


def test_run(spark):
    tokens = corpus_pipeline.run(spark, os.path.join(data_root(), "sf0.001"))
    assert tokens.count() > 50 and tokens.filter("n_tokens = 0").count() == 0
