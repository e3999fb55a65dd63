"""Tests that each pipeline stage filters out the expected documents and the final stage writes the remaining tokens."""

import os
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pandas as pd
from tokenizers import Tokenizer

import corpus_pipeline
from pairplay.llm import queries, tables
from pairplay.sources.scratch import stage
from tests.checks import collect_sorted
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    preserves_conflicting_columns,
    with_conflicting_columns,
)
from tests.stops import simulate_executor_loss


def write_corpus_folder(source_dir: str, output_dir: Path, docs: pd.DataFrame) -> str:
    docs.astype({name: "string" for name in ("text", "lang", "source")}).to_parquet(
        output_dir / "documents.parquet"
    )
    pd.read_parquet(f"{source_dir}/benchmark.parquet").to_parquet(
        output_dir / "benchmark.parquet"
    )
    return str(output_dir)


def test_each_stage_produces_expected_output(spark, tiny, tmp_path):
    docs = pd.read_parquet(f"{tiny}/documents.parquet")
    benchmark_text = pd.read_parquet(f"{tiny}/benchmark.parquet").text[0]
    longest_text = max(docs.text, key=len)
    # Inject synthetic documents: two with no language, an exact duplicate, a near-duplicate and one with benchmark contamination.
    injected_texts = {
        9000: None,
        9001: "12 34 !!",
        9002: longest_text,
        9003: f"{longest_text} End.",
        9004: f"{benchmark_text} {longest_text[:300]}",
    }
    injected_docs = pd.DataFrame(
        {"doc_id": injected_texts.keys(), "text": injected_texts.values(), "n_chars": 0}
    )
    folder = write_corpus_folder(
        tiny,
        tmp_path,
        pd.concat([docs, injected_docs, docs.head(5)], ignore_index=True),
    )

    df, id_counts_by_stage = (
        with_conflicting_columns(tables.read(spark, folder, tables.DOCUMENTS)),
        [],
    )
    for _, stage_fn in corpus_pipeline.STAGES[:-1]:
        df = stage(stage_fn(spark, df, folder))
        simulate_executor_loss(spark)
        assert df.columns == [
            *docs.columns,
            *CONFLICTING_COLUMN_NAMES,
        ] and preserves_conflicting_columns(df)
        id_counts_by_stage.append(Counter(row.doc_id for row in df.collect()))
    assert [
        sorted(injected_texts.keys() & id_counts.keys())
        for id_counts in id_counts_by_stage
    ] == [[9002, 9003, 9004], [9004], [], []]
    assert len(id_counts_by_stage[0]) >= 0.98 * len(docs) and len(
        id_counts_by_stage[2]
    ) >= 0.8 * len(docs)
    assert id_counts_by_stage[3].keys() < id_counts_by_stage[2].keys() and [
        max(id_counts.values()) for id_counts in id_counts_by_stage
    ] == [2, 1, 1, 2]

    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE))
    )
    expected, offset = [], 0
    for row in df.orderBy("doc_id").collect():
        token_ids = np.array(
            [*tokenizer.encode(row.text, add_special_tokens=False).ids, queries.END_ID],
            "<u4",
        )
        expected.append((row.doc_id, offset, len(token_ids), zlib.crc32(token_ids)))
        offset += len(token_ids)
    assert (
        sorted(
            collect_sorted(corpus_pipeline.run(spark, folder, str(tmp_path / "tokens")))
        )
        == expected
    )


def test_empty_corpus_produces_no_tokens(spark, tiny, tmp_path):
    folder = write_corpus_folder(
        tiny, tmp_path, pd.read_parquet(f"{tiny}/documents.parquet").head(0)
    )
    assert corpus_pipeline.run(spark, folder).collect() == []
