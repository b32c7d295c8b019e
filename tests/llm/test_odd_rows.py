"""Every operator copes with odd rows and empty tables, and keeps other columns as they are."""

import pytest

from forumpulse.llm import decontaminate, language, lines, packing, personal_data, quality, secret_scan, simhash, sketch
from tests.llm.conftest import as_docs, prose


def benchmark(spark):
    return spark.createDataFrame([(1, prose(2, 30)), (1, prose(2, 30)), (2, None), (None, "a"), (3, "")], "item_id long, text string")


def labels(spark):
    return spark.createDataFrame([(3, 1), (7, 0), (7, None), (None, 1)], "doc_id long, quality int")


ROW_FOR_ROW = {
    "quality": lambda spark, docs: quality.quality_scores(docs, quality.train_quality_model(docs, labels(spark))),
    "language": lambda spark, docs: language.predict_languages(docs, language.train_language_model(docs)),
    "components": lambda spark, docs: simhash.near_duplicate_components(docs),
    "edits": lambda spark, docs: sketch.compare_with_edits(docs),
    "personal data": lambda spark, docs: personal_data.personal_data(docs),
    "lines": lambda spark, docs: lines.drop_repeated_lines(docs),
}
OTHERS = {
    "packing": lambda spark, docs: packing.pack_documents(docs),
    "passages": lambda spark, docs: decontaminate.contaminated_passages(docs, benchmark(spark)),
    "candidates": lambda spark, docs: secret_scan.with_features(secret_scan.candidates(docs)),
    "clean": lambda spark, docs: decontaminate.without_contaminated(docs, benchmark(spark)),
    "distinct": lambda spark, docs: simhash.keep_one_per_component(docs),
    "good": lambda spark, docs: quality.keep_good_documents(docs, labels(spark)),
}


@pytest.mark.parametrize("name", ROW_FOR_ROW)
def test_one_result_for_each_row(spark, odd_texts, name):
    found = ROW_FOR_ROW[name](spark, as_docs(spark, odd_texts)).collect()
    key = lambda value: (value is None, value or 0)
    assert sorted((r["doc_id"] for r in found), key=key) == sorted((i for i, _ in odd_texts), key=key)


@pytest.mark.parametrize("name", OTHERS)
def test_odd_rows_do_not_fail(spark, odd_texts, name):
    docs = as_docs(spark, odd_texts)
    found = OTHERS[name](spark, docs)
    found.collect()
    if name in ("clean", "distinct", "good"):
        assert found.columns == docs.columns


@pytest.mark.parametrize("name", [*ROW_FOR_ROW, *OTHERS])
def test_empty_table(spark, name):
    assert (ROW_FOR_ROW | OTHERS)[name](spark, as_docs(spark, [])).collect() == []
