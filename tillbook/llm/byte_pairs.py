"""Byte-pair encoding (BPE) and decoding with a trained vocabulary from a ``tokenizer.json`` file.

A word's symbols are stored in a doubly linked list. A priority queue holds the merge rank of each adjacent pair, and
stale entries are skipped when popped (lazy deletion), so encoding a word of any length takes ``O(n log n)`` time.
Decoding concatenates the vocabulary's token strings. Neither operation requires a shuffle.

The ``tokenizers`` package is used only for the file's normalizer and pre-tokenizer, because their behavior depends on
its Unicode tables, which differ from Python's.
"""

import json
import os
import re
from array import array
from collections.abc import Callable, Iterator, Sequence
from heapq import heappop, heappush
from itertools import count, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillbook.session import overridden
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import read_table

WORD_VOCABULARY = "word_bpe_49k.json"

# Token ids and decoded text use several times as much memory as the input, in both the JVM and Python.
SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": 2**21}

_MAX_FILE_BYTES = 2**26
_REMEMBERED_WORDS = 800_000
_REMEMBERED_LENGTH = 48
_TOMBSTONE = -1
_END_OF_LATIN = 0x250

# Match a word with its leading Unicode whitespace. Punctuation after letters starts a new word.
_WHITESPACE_CHARS = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_WORD_PATTERN = re.compile(
    f"[{_WHITESPACE_CHARS}]*(?:[A-Za-zÀ-ÖØ-öø-ÿ]+(?=[ -&(-/:-@])|[^{_WHITESPACE_CHARS}]+)|[{_WHITESPACE_CHARS}]+"
)

_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


class MergeTable:
    """BPE merge rules, built from ``(left, right, merged)`` symbol ids in rank order."""

    def __init__(self, merges: Sequence[tuple[int, int, int]], symbols: int) -> None:
        self._merged = [merged for *_, merged in merges]
        # The extra last entry is for _TOMBSTONE, which has no merges.
        self._ranks: list[dict[int, int]] = [{} for _ in range(symbols + 1)]
        for rank, (left, right, _) in enumerate(merges):
            self._ranks[left][right] = rank

    def apply(self, symbols: Sequence[int]) -> list[int]:
        """Merge adjacent symbols, lowest rank first, breaking ties by leftmost position."""
        # A single sentinel marks both ends: it follows the last symbol and, as index -1, precedes the first.
        symbols, ranks, merged = [*symbols, _TOMBSTONE], self._ranks, self._merged
        size = len(symbols)
        prev_links = list(range(-1, size))
        next_links = list(range(1, size))
        # Each heap entry packs a rank and a position into one integer. It is stale if that position's rank has changed.
        pair_ranks = [ranks[left].get(right) for left, right in pairwise(symbols)] + [
            None
        ]
        heap = sorted(
            [
                rank * size + left
                for left, rank in enumerate(pair_ranks)
                if rank is not None
            ]
        )
        while heap:
            rank, left = divmod(heappop(heap), size)
            if pair_ranks[left] != rank:
                continue
            prev_pos, right = prev_links[left], next_links[left]
            next_pos = next_links[left] = next_links[right]
            prev_links[next_pos] = left
            symbol = symbols[left] = merged[rank]
            symbols[right], pair_ranks[right] = _TOMBSTONE, None
            rank = pair_ranks[prev_pos] = ranks[symbols[prev_pos]].get(symbol)
            if rank is not None:
                heappush(heap, rank * size + prev_pos)
            rank = pair_ranks[left] = ranks[symbol].get(symbols[next_pos])
            if rank is not None:
                heappush(heap, rank * size + left)
        return [symbol for symbol in symbols if symbol != _TOMBSTONE]


class BytePairCodec:
    """Encode and decode columns with a tokenizer file (at most 64 MB) that is read on the driver and broadcast.

    No special tokens are inserted, and the file's truncation and padding settings are ignored. Files that use
    unsupported options are rejected. If memory is limited, run with the settings in ``SMALL_ARROW_BATCH_CONF``.
    """

    def __init__(self, spark: SparkSession, path: str | Path) -> None:
        if Path(path).stat().st_size > _MAX_FILE_BYTES:
            raise ValueError(f"{path} is too large for a tokenizer file.")
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        if unsupported := _find_unsupported_options(config):
            raise ValueError(
                f"{path} needs what is not supported: {', '.join(unsupported)}"
            )
        self._definition = spark.sparkContext.broadcast(config)

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as token ids. Null or empty text gives an empty array; added tokens are never split."""
        broadcast_config = self._definition

        @F.arrow_udf("array<int>")
        def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoder = _Encoder(broadcast_config.value)
            for batch in batches:
                ids, offsets = array("i"), [0]
                for value in batch:
                    ids.frombytes(encoder.packed_ids(value.as_py() or ""))
                    offsets.append(len(ids))
                yield pa.ListArray.from_arrays(
                    pa.array(offsets, pa.int32()), np.frombuffer(ids, np.int32)
                )

        # Mark the UDF nondeterministic so the optimizer doesn't inline it and re-encode the text for each use of the ids.
        return encode_texts.asNondeterministic()(text)

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text, including special tokens and skipping null or unknown ids.

        A null array gives an empty string. A byte-level vocabulary restores the encoded bytes; a vocabulary without a
        decoder joins its tokens with spaces.
        """
        broadcast_config = self._definition

        @F.arrow_udf("string")
        def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            decode_table, separator = _build_decode_table(broadcast_config.value)
            for batch in batches:
                flat_ids = batch.flatten().fill_null(-1).to_numpy()
                tokens = decode_table.take(
                    pa.array(
                        flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(decode_table))
                    )
                )
                offsets = np.r_[0, np.cumsum(batch.value_lengths().fill_null(0))]
                offsets -= np.searchsorted(np.flatnonzero(tokens.is_null()), offsets)
                joined = pc.binary_join(
                    pa.ListArray.from_arrays(offsets, tokens.drop_null()), separator
                )
                yield pa.array(
                    [text.decode(errors="replace") for text in joined.to_pylist()],
                    pa.string(),
                )

        return decode_ids(ids)


def encode_documents(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Add or replace the ``token_ids`` column by encoding ``text``. All rows are kept, including duplicates.

    Null and empty texts produce no tokens, and long texts are not truncated. Empty input gives an empty result.
    """
    return docs.withColumn("token_ids", codec.encode("text"))


def decode_documents(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Add or replace the ``text`` column by decoding ``token_ids``."""
    return docs.withColumn("text", codec.decode("token_ids"))


class _BoundedCache(dict):
    """Memoize a function's results for short string keys, clearing the cache when it is full."""

    def __init__(self, compute: Callable[[str], bytes]) -> None:
        self._compute = compute

    def __missing__(self, key: str) -> bytes:
        value = self._compute(key)
        if len(key) <= _REMEMBERED_LENGTH:
            if len(self) >= _REMEMBERED_WORDS:
                self.clear()
            self[key] = value
        return value


class _Encoder:
    """Per-task BPE encoder. Most words recur, so results are cached to avoid repeated pre-tokenization and merging."""

    def __init__(self, config: dict) -> None:
        model = config["model"]
        pre_tokenize = _with_latin_fast_path(_build_pre_tokenizer(config))
        vocabulary = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        merge_ids = [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in pairs
        ]
        merges = MergeTable(merge_ids, max(vocabulary.values()) + 1)

        def encode_word(word: str) -> bytes:
            ids = []
            for pre_token in pre_tokenize(word):
                symbols = (*pre_token[:-1], pre_token[-1] + suffix)
                ids += merges.apply(
                    [vocabulary[symbol] for symbol in symbols if symbol in vocabulary]
                )
            return array("i", ids).tobytes()

        self._words = _BoundedCache(encode_word)
        self._added = {
            token["content"]: array("i", [token["id"]]).tobytes()
            for token in config["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_token = re.compile(f"({'|'.join(map(re.escape, longest_first))})")

    def packed_ids(self, text: str) -> bytes:
        """Return the text's token ids packed as 32-bit integers."""
        packed = []
        for index, part in enumerate(
            self._added_token.split(text) if self._added else [text]
        ):
            packed += (
                [self._added[part]]
                if index % 2
                else map(self._words.__getitem__, _WORD_PATTERN.findall(part))
            )
        return b"".join(packed)


def _build_pre_tokenizer(config: dict) -> Callable[[str], list[str]]:
    """Build a function that normalizes text and splits it into pre-tokens. Merges never cross pre-token boundaries."""
    steps = {name: config[name] for name in ("normalizer", "pre_tokenizer")}
    base = Tokenizer.from_str(
        json.dumps({**steps, "model": {"type": "BPE", "vocab": {}, "merges": []}})
    )
    normalize = base.normalizer.normalize_str if base.normalizer else str
    split = base.pre_tokenizer.pre_tokenize_str
    return lambda text: [pre_token for pre_token, _ in split(normalize(text))]


def _with_latin_fast_path(
    pre_tokenize: Callable[[str], list[str]],
) -> Callable[[str], list[str]]:
    """Wrap a pre-tokenizer to use a translation table for words made of a leading space and only Latin letters."""
    prefix, table = "".join(pre_tokenize(" a")), {}
    for letter in filter(str.isalpha, map(chr, range(_END_OF_LATIN))):
        pre_tokens = pre_tokenize(f" a{letter}a")
        if len(pre_tokens) == 1 and pre_tokens[0].startswith(prefix):
            table[ord(letter)] = pre_tokens[0][len(prefix) : -1]
    if not table:
        return pre_tokenize
    is_latin_word = re.compile(f" [{''.join(map(chr, table))}]+").fullmatch
    table[ord(" ")] = prefix[:-1]
    return lambda word: (
        [word.translate(table)] if is_latin_word(word) else pre_tokenize(word)
    )


def _build_decode_table(config: dict) -> tuple[pa.Array, bytes]:
    """Return an array of token bytes indexed by id (null for unused ids) and the token separator."""
    tokens = {token_id: token for token, token_id in config["model"]["vocab"].items()}
    tokens.update({token["id"]: token["content"] for token in config["added_tokens"]})
    alphabet = _byte_alphabet() if config["decoder"] else {}
    decode_table = [None] * (max(tokens) + 1)
    for token_id, token in tokens.items():
        byte_values = list(map(alphabet.get, token))
        decode_table[token_id] = (
            token.encode() if None in byte_values else bytes(byte_values)
        )
    return pa.array(decode_table, pa.binary()), b"" if config["decoder"] else b" "


def _byte_alphabet() -> dict[str, int]:
    """Map byte-level BPE characters to bytes. Visible Latin-1 bytes keep their code point; the rest start at U+0100."""
    code_points = count(256)
    return {
        chr(byte if chr(byte).isprintable() and byte != 32 else next(code_points)): byte
        for byte in range(256)
    }


def _find_unsupported_options(config: dict) -> list[str]:
    model = config["model"]
    decoder = config["decoder"]
    unsupported = [option for option in _UNSUPPORTED_MODEL_OPTIONS if model.get(option)]
    unsupported += [
        name
        for name in _UNSUPPORTED_TOKEN_OPTIONS
        if any(token[name] for token in config["added_tokens"])
    ]
    if "merges" not in model:
        unsupported.append("a model without merges")
    if decoder and decoder["type"] != "ByteLevel":
        unsupported.append(f"a {decoder['type']} decoder")
    if not (
        config["pre_tokenizer"]
        and _splits_at_word_boundaries(_build_pre_tokenizer(config))
    ):
        unsupported.append("pieces that run on past the end of a word")
    return unsupported


def _splits_at_word_boundaries(pre_tokenize: Callable[[str], list[str]]) -> bool:
    sample = "One two,  three.\n\n4 5\tsix's seven-up ! \n"
    return pre_tokenize(sample) == [
        token for word in _WORD_PATTERN.findall(sample) for token in pre_tokenize(word)
    ]


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its ids and decoded text, to validate tokenization.

    ``tokenizer`` defaults to the ``WORD_VOCABULARY`` file in the directory given by ``TOKENIZER_DIR``.
    """
    codec = BytePairCodec(
        spark, tokenizer or Path(os.environ["TOKENIZER_DIR"], WORD_VOCABULARY)
    )
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    digests = decode_documents(encode_documents(docs, codec), codec).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
    with overridden(spark, SMALL_ARROW_BATCH_CONF):
        return materialize(digests)
