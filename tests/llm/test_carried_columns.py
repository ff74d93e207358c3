"""Every operator that returns documents must preserve metadata columns such as crawl times, headers and scores."""

import random

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.llm.corpora import documents, random_prose
from tests.support import assert_same_rows, create_df
from tillbook.llm.decontamination import drop_contaminated
from tillbook.llm.jaccard_join import drop_near_duplicates
from tillbook.llm.licences import fit_licence_classifier
from tillbook.llm.mixing import mix_sources
from tillbook.llm.quality_rules import apply_quality_rules
from tillbook.llm.substrings import drop_repeated_passages, remove_repeated_passages
from tillbook.llm.token_counts import count_tokens, load_tokenizer
from tillbook.llm.toxicity import fit_toxicity

METADATA_COLUMNS = {
    "source": "'web'",
    "crawled_at": "TIMESTAMP '2024-03-31 03:30:00' + make_interval(0, 0, 0, int(doc_id))",
    "written_at": "TIMESTAMP_NTZ '2024-03-31 02:30:00'",
    "day": "IF(doc_id = 1, NULL, DATE '2024-02-29')",
    "headers": "map('length', doc_id)",
    "links": "array(named_struct('seen', TIMESTAMP '2024-01-01 00:00:00', 'weights', array(1F, 2F)))",
    "origin": "IF(doc_id = 2, NULL, named_struct('shard', 7, 'digest', X'00FF'))",
    "price": "CAST(doc_id / 8 AS DECIMAL(20, 3))",
    "extra": "parse_json('{\"a\": [1, null]}')",
    "nothing": "NULL",
    "Shard": "'differs from an inner name only in case'",
}

OPERATORS = {
    "near_duplicates": drop_near_duplicates,
    "repeated_passages": remove_repeated_passages,
    "repeated_passages_as_a_filter": drop_repeated_passages,
    "mixing": mix_sources,
    "quality_rules": apply_quality_rules,
    "licences": lambda docs: fit_licence_classifier(docs).scan(docs),
    "token_counts": lambda docs: count_tokens(docs, load_tokenizer()),
    "toxicity": lambda docs: fit_toxicity(
        docs, docs.selectExpr("doc_id", "0 AS toxic")
    ).drop_toxic(docs),
    "benchmark": lambda docs: drop_contaminated(
        docs, create_df(docs.sparkSession, [(1, "x")], "item_id int, text string")
    ),
}


def to_json_rows(df: DataFrame) -> DataFrame:
    return df.select(F.to_json(F.struct("doc_id", "text", *METADATA_COLUMNS)))


@pytest.mark.parametrize("operator", OPERATORS)
def test_preserves_metadata_columns_of_any_type(spark, settings, operator):
    settings("spark.sql.session.timeZone", "Europe/Berlin")
    rng = random.Random(1)
    docs = documents(spark, [random_prose(rng, 9) for _ in range(4)])
    docs_with_metadata = docs.withColumns(
        {name: F.expr(expression) for name, expression in METADATA_COLUMNS.items()}
    )
    assert_same_rows(
        to_json_rows(OPERATORS[operator](docs_with_metadata)),
        to_json_rows(docs_with_metadata),
    )
