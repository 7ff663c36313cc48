"""The corpus pipeline on the smallest tables."""

from corpus_pipeline import STAGES, run
from listingflow.sources.tables import read_table


def test_stages_keep_columns_and_lose_no_clean_language(spark, small):
    docs = read_table(spark, small, "documents")
    for name, stage in STAGES[:-1]:
        assert stage(spark, docs, small).columns == docs.columns, name
    kept = run(spark, small)
    assert 0 < kept.count() <= docs.count() and kept.where("n_tokens * 4 != octet_length(ids)").count() == 0
