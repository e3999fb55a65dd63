"""Token files store the tokenizer's exact ids at the minimum bit width and support random access."""

import io
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pairplay.llm import encoding, token_files
from pairplay.llm.bit_packing import TokenFile, pack, unpack, write_token_file
from pairplay.sources.location import Location
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    with_conflicting_columns,
)
from tests.stops import simulate_executor_loss

hypothesis_settings = settings(
    max_examples=200, deadline=None, database=None, derandomize=True
)
EDGE_CASE_FRAGMENTS = [
    "<|endoftext|>",
    "'s",
    "'",
    " ",
    "\n",
    "\x1c",
    "\x85",
    "\u00a0",
    "\u0301",
    "^",
    "Σ",
    "a",
    "word",
    "1",
]


def read_tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


@pytest.fixture(scope="module")
def encoders():
    return encoding.WordEncoder(read_tokenizer_file()), encoding.TextEncoder(
        read_tokenizer_file()
    )


@pytest.mark.parametrize("bits", range(1, 33))
def test_bit_packing_round_trips_at_every_width(bits):
    for count in (0, 1, 7, 8, 101):
        ids = np.random.default_rng(count).integers(
            1 << bits, size=count, dtype=np.uint32
        )
        packed_int = sum(int(value) << bits * index for index, value in enumerate(ids))
        assert pack(ids, bits) == packed_int.to_bytes(-(-count * bits // 8), "little")
        assert unpack(pack(ids, bits), bits, count).tolist() == ids.tolist()


def test_pack_rejects_id_exceeding_bit_width():
    with pytest.raises(ValueError):
        pack(np.array([8], np.uint32), 3)


def test_range_read_skips_unrelated_blocks_and_detects_corruption():
    ids = np.arange(1000, dtype=np.uint32)
    stream = io.BytesIO()
    write_token_file(
        stream,
        [(pa.array([5, None]), ids, np.array([400, 600]))],
        bits=10,
        block_ids=64,
    )
    # Deliberately corrupt the first block.
    corrupted = TokenFile(pa.BufferReader(b"\xff" + stream.getvalue()[1:]))
    assert corrupted.read(70, 1000).tolist() == list(range(70, 1000))
    with pytest.raises(ValueError, match="block 0"):
        corrupted.read(63, 65)
    with pytest.raises(ValueError, match="not a complete"):
        TokenFile(pa.BufferReader(stream.getvalue()[:-1]))


@hypothesis_settings
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_word_encoder_matches_text_encoder(encoders, texts):
    by_word, by_text = (
        [part.tolist() for part in encoder.encode(pa.array(texts))]
        for encoder in encoders
    )
    assert by_word == by_text


def test_word_cache_eviction_does_not_change_ids(encoders, monkeypatch):
    monkeypatch.setattr(encoding, "MEMORY_WORDS", 64)
    texts = pa.array([" ".join(generate_words(seed, 500)) for seed in range(4)])
    assert np.array_equal(
        encoding.WordEncoder(read_tokenizer_file()).encode(texts)[0],
        encoders[1].encode(texts)[0],
    )


def test_word_encoder_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="keeps white space"):
        encoding.WordEncoder(read_tokenizer_file("byte_bpe_50k.json"))


@pytest.mark.parametrize(
    ("name", "end_id", "bits", "by_word"),
    [("word_bpe_49k.json", 2, 16, True), ("byte_bpe_50k.json", 70_000, 17, False)],
)
def test_documents_round_trip_in_order(spark, tmp_path, name, end_id, bits, by_word):
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(generate_words(0, 150_000)),
        "twice",
        "twice",
        *(f"number {n}" for n in range(40)),
    ]
    ids = [None, *range(-4, 5), 7, 7, *range(2**40, 2**40 + 40)]
    tokenizer = Tokenizer.from_str(read_tokenizer_file(name))
    folder = Location(spark, tmp_path / "token files")
    expected = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for text in texts
    ]
    docs = with_conflicting_columns(documents(spark, texts[::-1], ids[::-1]))
    token_files.write_tokens(
        docs,
        folder,
        read_tokenizer_file(name),
        end_id=end_id,
        by_word=by_word,
        n_ranges=4,
        block_ids=1000,
    )
    simulate_executor_loss(spark)

    stored = token_files.read_documents(folder).orderBy("start").collect()
    stream = sum(expected, [])
    assert [row.doc_id for row in stored] == ids
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in stored] == expected
    assert [stream[row.start : row.start + row.n_tokens] for row in stored] == expected
    assert token_files.read_range(folder, 5, len(stream) - 9).tolist() == stream[5:-9]
    sizes = [file.stat().st_size for file in tmp_path.glob("*/tokens-*.bin")]
    assert len(sizes) == 4 and sum(sizes) == pytest.approx(
        len(stream) * bits / 8, rel=0.01
    )


def test_large_range_rolls_over_to_new_files_independent_of_batch_size(
    spark, tmp_path, configure
):
    texts = [
        *(" ".join(generate_words(seed, seed % 20)) for seed in range(200)),
        *[None] * 300,
        " ".join(generate_words(0, 3000)),
        "end",
    ]
    tokenizer = Tokenizer.from_str(read_tokenizer_file())
    written = []
    expected = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]
    for rows_per_batch in ("7", "1000"):
        configure({"spark.sql.execution.arrow.maxRecordsPerBatch": rows_per_batch})
        folder = Location(spark, tmp_path / rows_per_batch)
        token_files.write_tokens(
            documents(spark, texts),
            folder,
            read_tokenizer_file(),
            end_id=2,
            n_ranges=1,
            file_bytes=1000,
        )
        written.append(
            {
                file.name: file.read_bytes()
                for file in tmp_path.glob(f"{rows_per_batch}/tokens-*.bin")
            }
        )
    assert written[0] == written[1]
    *regular_file_sizes, long_text_file_size = sorted(map(len, written[0].values()))
    assert (
        len(regular_file_sizes) > 10
        and max(regular_file_sizes) < 1300 < long_text_file_size
    )

    stored = token_files.read_documents(folder).orderBy("doc_id").collect()
    stream = sum(expected, [])
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in stored] == expected
    assert [stream[row.start : row.start + row.n_tokens] for row in stored] == expected
    assert token_files.read_range(folder, 0, len(stream)).tolist() == stream


def test_empty_table_writes_no_files_and_existing_folder_is_not_overwritten(
    spark, tmp_path
):
    folder = Location(spark, tmp_path / "tokens")
    assert (
        token_files.write_tokens(
            documents(spark, []), folder, read_tokenizer_file(), end_id=2
        ).collect()
        == []
    )
    assert token_files.read_documents(folder).collect() == []
    with pytest.raises(FileExistsError):
        token_files.write_tokens(
            documents(spark, ["a"]), folder, read_tokenizer_file(), end_id=2
        )
