"""The corpus pipeline on the smallest stored tables."""

import corpus_pipeline
from metropulse.llm.common import stored
from metropulse.sources.tables import read_table


def test_stages_keep_columns_and_take_effect(spark, sf0001):
    docs = read_table(spark, sf0001, "documents")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, sf0001), name)
        assert docs.columns == columns
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True)
    assert counts[1] < counts[0] and counts[3] > counts[0] / 2
    assert docs.where(r"text rlike '[a-z0-9]+@[a-z0-9]+[.]example'").count() == 0
    packed = stored(corpus_pipeline.STAGES[-1][1](spark, docs, sf0001), "packed")
    assert packed.select("doc_id").distinct().count() == counts[-1]
