"""Tests for bit packing and token files, using round trips and the reference tokenizer."""

from __future__ import annotations

import os
import zlib
from functools import cache
from itertools import accumulate, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from tallyworth.llm import queries, tokenizing
from tallyworth.llm.token_format import (
    TokenFileReader,
    TokenFolderReader,
    required_bit_width,
    pack_ids,
    unpack_ids,
)
from tallyworth.llm.token_output import FileSizes, read_tokens, write_tokens
from tests.llm.samples import documents, prose
from tests.rows import collect_multiset, make_multiset

TEXT_FRAGMENTS = [
    *"aB1'.ΣİéŁ字𝄞 \t\n\r\x0b\x1c\x85\xa0́ \0",
    "'s",
    "ll",
    "<|endoftext|>",
]


def get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def encoders(name: str) -> tuple[Tokenizer, tokenizing.TextEncoder]:
    tokenizer_json = Path(get_tokenizer_path(name)).read_text(encoding="utf-8")
    return Tokenizer.from_str(tokenizer_json), tokenizing.TextEncoder(tokenizer_json)


def plain_ids(text: str | None, name: str = queries.TOKENIZER_FILE) -> list[int]:
    return encoders(name)[0].encode(text or "", add_special_tokens=False).ids


@given(st.integers(1, 32), st.data())
def test_packing_round_trips_at_every_width(bits, data):
    ids = data.draw(st.lists(st.integers(0, 2**bits - 1)))
    packed = pack_ids(np.array(ids, np.uint32), bits)
    packed_int = sum(value << bits * i for i, value in enumerate(ids))
    assert packed == packed_int.to_bytes((bits * len(ids) + 7) // 8, "little")
    assert unpack_ids(packed, bits, len(ids)).tolist() == ids


def test_bit_widths_are_minimal_and_enforced():
    widths = [
        required_bit_width(max_id) for max_id in (0, 1, 2, 31_999, 65_535, 65_536)
    ]
    assert widths == [1, 1, 2, 15, 16, 17]
    with pytest.raises(ValueError):
        pack_ids(np.array([8]), 3)


@pytest.mark.parametrize(
    "name, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(), min_size=1
    )
)
def test_encoder_matches_tokenizer(name, by_word, texts):
    encoder = encoders(name)[1]
    encoded = encoder.encode(pa.array(["skipped", *texts])[1:])
    assert encoder.by_word == by_word
    assert [encoded.row(i).tolist() for i in range(len(texts))] == [
        plain_ids(text, name) for text in texts
    ]


def test_encoder_matches_tokenizer_for_characters_in_any_word_position():
    chars = [chr(code_point) for code_point in [*range(0x21, 0x600), 0x1100, 0x1161]]
    texts = [f"{a} {a}{b}, x{a}y!? Ab{a} {a}'s {a}'" for a, b in zip(chars, chars[1:])]
    encoded = encoders(queries.TOKENIZER_FILE)[1].encode(pa.array(texts))
    assert encoded.values.tolist() == list(chain(*map(plain_ids, texts)))


def test_added_token_is_matched_inside_words():
    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.TOKENIZER_FILE))
    tokenizer.add_tokens(["qzx"])
    encoded = tokenizing.TextEncoder(tokenizer.to_str()).encode(pa.array(["aqzxb, c"]))
    assert encoded.values.tolist() == tokenizer.encode("aqzxb, c").ids


def test_word_cache_eviction_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "_MEMORY_BYTES", 0)
    for text in map(prose, [300] * 3, range(3)):
        encoded = encoders(queries.TOKENIZER_FILE)[1].encode(pa.array([text]))
        assert encoded.values.tolist() == plain_ids(text)


def test_edge_cases_round_trip_across_files_at_unaligned_bit_width(
    spark, configure, tmp_path
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    tokenizer = Tokenizer(
        models.WordLevel({word: i for i, word in enumerate("?.abc")}, "?")
    )
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.enable_truncation(2)
    tokenizer.save(tokenizer_file := str(tmp_path / "tokenizer.json"))
    texts = ["a b c " * 30_000, "b a", None, "c", "b a", "", "x"]
    docs = documents(spark, texts, [5, 2, 9, None, 2, -1, 7], origin=texts)
    output_dir = str(tmp_path / "my tokens")
    sizes = FileSizes(block_ids=1001, file_ids=3)
    write_tokens(docs, output_dir, tokenizer_file, end_id=1, sizes=sizes)

    ids = [[4, 1], [1], [3, 2, 1], [3, 2, 1], [2, 3, 4] * 30_000 + [1], [0, 1], [1]]
    offsets = accumulate(map(len, ids), initial=0)
    expected = list(zip([None, -1, 2, 2, 5, 7, 9], offsets, map(len, ids), ids))
    assert read_tokens(spark, output_dir).orderBy("start").collect() == expected

    reader = TokenFolderReader(output_dir)
    all_ids = list(chain(*ids))
    assert reader.manifest["bits"] == 3 and len(reader.manifest["files"]) > 2
    assert (
        sum(file.stat().st_size for file in Path(output_dir).glob("*.tokens"))
        < len(reader) * 0.4
    )
    for start, stop in ((0, len(all_ids)), (2, 11), (1005, 3020), (4, 4)):
        assert reader.ids(start, stop).tolist() == all_ids[start:stop]
    with pytest.raises(FileExistsError):
        write_tokens(docs, output_dir, tokenizer_file, end_id=1)


def test_ignores_files_not_in_manifest(spark, tmp_path):
    write_tokens(
        documents(spark, []),
        str(tmp_path),
        get_tokenizer_path(queries.TOKENIZER_FILE),
        end_id=1,
    )
    (tmp_path / "lost-attempt.tokens").write_bytes(bytes(99))
    assert (
        read_tokens(spark, str(tmp_path)).count()
        == len(TokenFolderReader(str(tmp_path)))
        == 0
    )
    with pytest.raises(ValueError):
        TokenFileReader(pa.BufferReader(bytes(99)))


def test_packed_sample_documents_match_tokenizer_output(spark, sample_dir):
    expected, offset = [], 0
    for row in (
        pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    ):
        ids = np.array([*plain_ids(row["text"]), 1], "<u4")
        expected.append((row["doc_id"], offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert collect_multiset(queries.packed_tokens(spark, sample_dir)) == make_multiset(
        *expected
    )
