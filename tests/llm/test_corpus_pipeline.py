"""End-to-end tests for the five-stage corpus pipeline. The credential used here is fake."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from playtally.llm import byte_bpe
from playtally.llm.corpus import store
from tests.builders import collect_row_counts
from tests.llm.corpora import (
    documents,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(1)
    valid_rows = [
        (
            doc_id,
            generate_text(rng, 80, language),
            language,
            "large" if doc_id < 45 else None,
        )
        for doc_id, language in enumerate(["north", "south"] * 30)
    ]
    valid_rows[59] = (59, f"{valid_rows[59][1]} password=madeup4test", None, None)
    rejected_rows = [
        (60, None),
        (61, ""),
        (62, "1 2 3"),
        (63, valid_rows[0][1]),
        (64, replace_random_words(rng, valid_rows[1][1], 1)),
        valid_rows[2],
    ]
    docs = with_conflicting_columns(documents(spark, valid_rows + rejected_rows))

    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(store(stage(spark, results[-1], str(tmp_path))))
    _, filtered, deduplicated, redacted, mixed, encoded = results

    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    assert sorted(row.doc_id for row in filtered.collect()) == sorted(
        [*range(60), 2, 63, 64]
    )
    assert sorted(row.doc_id for row in deduplicated.collect()) == list(range(60))
    texts = {
        row.doc_id: row.text
        for row in redacted.filter("n_chars = length(text)").collect()
    }
    assert texts == {
        doc_id: text.replace("madeup4test", "[SECRET]")
        for doc_id, text, *_ in valid_rows
    }
    source_counts = Counter(row.source for row in mixed.collect())
    assert (
        abs(source_counts["large"] - source_counts[None]) <= 6
        and abs(source_counts.total() - 60) <= 4
    )
    text = byte_bpe.decode(F.col("ids"), byte_bpe.read_ranks()).cast("string")
    decoded = encoded.filter("round_trip").withColumn("text", text)
    assert collect_row_counts(decoded, "doc_id", "text") == collect_row_counts(
        mixed, "doc_id", "text"
    )


def test_encode_stage_does_not_embed_vocabulary_in_plan_or_rows(
    spark, tmp_path, capsys
):
    corpus_pipeline.encode(
        spark, documents(spark, ["one two two"]), str(tmp_path)
    ).explain("formatted")
    plan = capsys.readouterr().out
    assert len(plan) < 50_000
    assert not re.search(r" AS (maps|pieces)", plan)


def test_empty_corpus_produces_empty_result(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
