"""Filters drop exactly the rejected rows and avoid shuffling the rest, even if rejected keys cannot be broadcast."""

import pytest

from oddsloom.llm.decontamination import drop_contaminated
from oddsloom.llm.exclusion import bloom_anti_join
from oddsloom.llm.inputs import TABLE_SCHEMAS
from oddsloom.llm.near_duplicates import drop_near_duplicates
from oddsloom.llm.quality_rules import drop_rejected
from oddsloom.runtime import checkpointed
from oddsloom.sources.tables import literal_table
from tests.llm.corpus import documents, generate_text


@pytest.fixture(autouse=True)
def no_broadcast_of_rejects(monkeypatch, settings):
    monkeypatch.setattr("oddsloom.runtime.BROADCAST_BYTES", 0)
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )


def count_shuffled_rows(df):
    """Return the number of full rows written by shuffles. The DataFrame must already have been collected."""

    def count_in_subtree(node):
        records_written, children = 0, node.children()
        if node.nodeName() == "Exchange" and "row#" in node.output().toString():
            records_written = node.metrics().apply("shuffleRecordsWritten").value()
        return records_written + sum(
            count_in_subtree(children.apply(i)) for i in range(children.size())
        )

    return count_in_subtree(df._jdf.queryExecution().executedPlan())


@pytest.mark.parametrize(
    "max_words, most_shuffled", [(2**21, 2200), (1, 20_000)], ids=["roomy", "saturated"]
)
def test_shuffles_only_bloom_filter_hits_and_keeps_false_positives(
    spark, monkeypatch, max_words, most_shuffled
):
    monkeypatch.setattr("oddsloom.llm.exclusion.MAX_FILTER_WORDS", max_words)
    df = spark.range(20_000).selectExpr("nullif(id div 2, 7) AS key", "id AS row")
    filtered_df = bloom_anti_join(
        df, checkpointed(spark.range(0, 10_000, 10).toDF("key")), "key"
    )
    assert sorted(record.row for record in filtered_df.collect()) == [
        row_id for row_id in range(20_000) if row_id // 2 % 10
    ]
    assert 2000 < count_shuffled_rows(filtered_df) <= most_shuffled


@pytest.mark.parametrize(
    "rejected", [100, 101, 102], ids=["too short", "copied", "contaminated"]
)
def test_filters_avoid_shuffling_clean_documents(spark, rejected):
    item = generate_text(-1, 30)
    texts = [
        *(generate_text(seed + 2, 150) for seed in range(100)),
        "short",
        generate_text(2, 150),
        f"{generate_text(200, 150)} {item}",
    ]
    docs = checkpointed(documents(spark, list(enumerate(texts))))
    benchmark = literal_table(spark, [(1, item)], TABLE_SCHEMAS["benchmark"])
    filters = {
        100: drop_rejected,
        101: drop_near_duplicates,
        102: lambda df: drop_contaminated(df, benchmark),
    }
    filtered_df = filters[rejected](docs)
    assert sorted(row.doc_id for row in filtered_df.collect()) == [
        doc_id for doc_id in range(103) if doc_id != rejected
    ]
    assert count_shuffled_rows(filtered_df) in (
        [0] if filters[rejected] is drop_rejected else range(1, 5)
    )
