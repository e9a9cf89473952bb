"""Test byte-pair encoding against a naive merge loop and the tokenizers library, and verify round trips."""

import json
import os
import random
from hashlib import sha256
from itertools import pairwise
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import documents, edge_case_rows, table, with_conflicting_columns
from tests.support import row_multiset, executed_plan, read_rows, collect_tuples
from tillbook.llm import byte_pairs
from tillbook.llm.byte_pairs import (
    BytePairCodec,
    MergeTable,
    decode_documents,
    encode_documents,
    token_digests,
)

BYTE_VOCABULARY = "byte_bpe_50k.json"

# Synthetic edge cases for case folding, Unicode composition, whitespace and special-token handling.
EDGE_CASE_CHARS = [
    *"aAe'sStT1²٣.,!<|> \t\n\r\x00\x1c\x85\xa0\u180e\u2000\u2028\u200b\u3000\ufeffΣςİßǅ\u0301\u0338\u0323中😀"
]
EDGE_CASE_CHARS += ["'ll", "  ", "\u1100", "\u1161", "\U00011935\U00011930", "\ua7cb"]
EDGE_CASE_CHARS += ["<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>"]


def vocabulary_path(name):
    return Path(os.environ["TOKENIZER_DIR"], name)


def generate_noisy_texts():
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(EDGE_CASE_CHARS, k=rng.randrange(14))) for _ in range(5000)
    ]
    texts += [
        "".join(rng.choices([*map(chr, range(0x260)), *" " * 150], k=200))
        for _ in range(200)
    ]
    unicode_chars = [
        chr(code_point)
        for code_point in range(0, 0x32400, 3)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts += [
        " a".join(unicode_chars[start : start + 500])
        for start in range(0, len(unicode_chars), 500)
    ]
    return (
        texts
        + [text for _, text, *_ in edge_case_rows()]
        + ["ab" * 100_000, "a" * 100_001, " " * 50_000]
    )


def test_priority_queue_merge_matches_brute_force():
    rng = random.Random(2)
    for _ in range(300):
        pairs = list({(rng.randrange(6), rng.randrange(6)) for _ in range(14)})
        ranks, merged_ids = {pair: rank for rank, pair in enumerate(pairs)}, [
            rng.randrange(6) for _ in pairs
        ]
        symbols = expected = rng.choices(range(3), k=rng.randrange(30))
        while candidates := [
            (ranks[pair], left)
            for left, pair in enumerate(pairwise(expected))
            if pair in ranks
        ]:
            rank, left = min(candidates)
            expected = [*expected[:left], merged_ids[rank], *expected[left + 2 :]]
        assert (
            MergeTable(
                [(*pair, new_id) for pair, new_id in zip(pairs, merged_ids)], 6
            ).apply(symbols)
            == expected
        )


@pytest.mark.parametrize("name", [byte_pairs.WORD_VOCABULARY, BYTE_VOCABULARY])
def test_edge_case_encoding_and_decoding_match_tokenizers_library(spark, name):
    texts = generate_noisy_texts()
    path = vocabulary_path(name)
    codec = BytePairCodec(spark, path)
    tokenizer = Tokenizer.from_file(str(path))
    decoded_df = decode_documents(
        encode_documents(documents(spark, enumerate(texts)), codec), codec
    )
    actual = sorted(collect_tuples(decoded_df, "doc_id", "token_ids", "text"))
    for text, (_, ids, decoded) in zip(texts, actual, strict=True):
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids, repr(
            text
        )[:200]
        assert decoded == tokenizer.decode(ids, skip_special_tokens=False)
        assert name != BYTE_VOCABULARY or decoded == (text or "")
    plan = executed_plan(decoded_df.where("doc_id < 9"))
    assert plan.count("encode_texts") == 1 and "Exchange" not in plan


def test_decode_skips_unknown_ids_and_replaces_incomplete_utf8(spark):
    id_lists = [[64, None, -1, 10**6, 65], None, [], [127], [127, 102]]
    tokens_df = table(spark, enumerate(id_lists), "doc_id long, token_ids array<int>")
    decoded_df = decode_documents(
        tokens_df, BytePairCodec(spark, vocabulary_path(BYTE_VOCABULARY))
    )
    assert [
        text for _, text in sorted(collect_tuples(decoded_df, "doc_id", "text"))
    ] == ["ab", "", "", "\ufffd", "é"]


def test_round_trip_preserves_rows_and_extra_columns(spark):
    codec = BytePairCodec(spark, vocabulary_path(BYTE_VOCABULARY))
    docs = with_conflicting_columns(documents(spark, edge_case_rows()))
    expected = with_conflicting_columns(
        documents(spark, edge_case_rows()).fillna("", ["text"])
    )
    reencoded_df = encode_documents(encode_documents(docs, codec), codec)
    assert row_multiset(
        decode_documents(reencoded_df, codec).drop("token_ids")
    ) == row_multiset(expected)
    assert encode_documents(docs.limit(0), codec).isEmpty()


def test_word_cache_is_bounded(monkeypatch):
    monkeypatch.setattr(byte_pairs, "_REMEMBERED_WORDS", 10)
    cache = byte_pairs._BoundedCache(str.encode)
    words = [*map(str, range(95)), "x" * 1000]
    assert [cache[word].decode() for word in words] == words and len(cache) == 5


def test_rejects_unsupported_tokenizer_config(spark, tmp_path):
    config = json.loads(vocabulary_path(BYTE_VOCABULARY).read_text())
    config["model"]["dropout"], config["pre_tokenizer"]["use_regex"] = 0.1, False
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="dropout, pieces that run on"):
        BytePairCodec(spark, tmp_path / "other.json")


def test_token_digests_match_reference_for_every_document(spark, medium_dir):
    tokenizer = Tokenizer.from_file(str(vocabulary_path(byte_pairs.WORD_VOCABULARY)))
    expected = {}
    for row in read_rows(medium_dir, "documents"):
        ids = tokenizer.encode(row["text"], add_special_tokens=False).ids
        digest_inputs = (
            " ".join(map(str, ids)),
            tokenizer.decode(ids, skip_special_tokens=False),
        )
        expected[
            (
                row["doc_id"],
                len(ids),
                *[sha256(text.encode()).hexdigest() for text in digest_inputs],
            )
        ] = 1
    assert row_multiset(token_digests(spark, medium_dir)) == expected
