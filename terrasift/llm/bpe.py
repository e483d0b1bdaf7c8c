"""Byte-level BPE encoding and decoding, with merges chosen from a segment tree over the ranks of adjacent pairs.

Texts are processed independently, so there is no shuffle. Only the vocabulary is broadcast.
"""

from __future__ import annotations

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from terrasift.llm.documents import with_derived_columns
from terrasift.llm.hashing import RaggedArray
from terrasift.llm.merge_tree import MergeRules
from terrasift.llm.pretokenizer import Pretokenizer
from terrasift.llm.workers import kernel_column, to_list_array

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
# Maximum bytes of text per batch. Merges are applied once per distinct pre-token in each batch.
MAX_BATCH_BYTES = 4 * 1024 * 1024

TOKEN_IDS_TYPE = pa.list_(pa.int32())
_ROUND_TRIP_TYPE = pa.struct({"token_ids": TOKEN_IDS_TYPE, "decoded": pa.string()})


class Vocabulary:
    """A byte-level BPE vocabulary, loaded from a file in the JSON format of the ``tokenizers`` library."""

    def __init__(self, path: str | None = None):
        """Load the vocabulary from ``path``, which defaults to ``$TOKENIZER_DIR/byte_bpe_50k.json``."""
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError("name a vocabulary file, or set TOKENIZER_DIR")
        config = json.loads(
            Path(
                path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
            ).read_bytes()
        )
        _validate_byte_level_bpe(config)
        vocab = config["model"]["vocab"]
        alphabet = _byte_alphabet()
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        )
        self._rules = MergeRules(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
        )
        self._byte_tokens = np.array([vocab[char] for char in alphabet], np.int32)
        self._pretokenizer = Pretokenizer()

        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )

        char_to_byte = {char: byte for byte, char in enumerate(alphabet)}
        id_to_bytes = {
            i: bytes(map(char_to_byte.get, token))
            for token, i in vocab.items()
            if token not in self._added
        }
        id_to_bytes |= {i: token.encode() for token, i in self._added.items()}
        self._spellings = pa.array(
            [id_to_bytes.get(i) for i in range(max(id_to_bytes) + 1)], pa.binary()
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        parts_by_text = [
            self._added_pattern.split(text or "") for text in texts.to_pylist()
        ]
        parts = [part for text_parts in parts_by_text for part in text_parts]
        pretokens, n_pretokens = self._pretokenizer.split(
            parts, [part in self._added for part in parts]
        )
        pretokens = pretokens.dictionary_encode()
        token_ids = self._encode_pieces(pretokens.dictionary).take(pretokens.indices)
        token_counts = RaggedArray(
            token_ids.value_lengths().to_numpy(), n_pretokens
        ).sums()
        return to_list_array(
            token_ids.flatten(),
            RaggedArray(token_counts, np.array([len(p) for p in parts_by_text])).sums(),
        )

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        token_bytes = self._spellings.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._spellings)))
        )
        by_text = to_list_array(
            token_bytes.fill_null(b""),
            pc.list_value_length(token_ids).fill_null(0).to_numpy(),
        )
        text_bytes = pc.binary_join(by_text, pa.scalar(b""))
        return pa.array(
            [text.decode(errors="replace") for text in text_bytes.to_pylist()],
            pa.string(),
        )

    def round_trip(self, texts: pa.Array) -> pa.StructArray:
        token_ids = self.encode(texts)
        return pa.StructArray.from_arrays(
            [token_ids, self.decode(token_ids)], type=_ROUND_TRIP_TYPE
        )

    def _encode_pieces(self, pretokens: pa.Array) -> pa.ListArray:
        lengths = pc.binary_length(pretokens).to_numpy().astype(np.int64)
        data = np.frombuffer(pretokens.buffers()[2], np.uint8, lengths.sum())
        merged = to_list_array(
            *self._rules.apply(RaggedArray(self._byte_tokens[data], lengths))
        )
        added_idx = pc.index_in(pretokens, pa.array(list(self._added), pa.binary()))
        if added_idx.null_count == len(added_idx):
            return merged
        return pc.coalesce(
            pa.array([[i] for i in self._added.values()], TOKEN_IDS_TYPE).take(
                added_idx
            ),
            merged,
        )


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize ``text`` into a ``token_ids`` column, which is empty for null or empty text.

    No special tokens are added, and there is no truncation or padding. Special tokens in the text map to their ids.
    """
    token_ids = kernel_column(
        docs.sparkSession, vocabulary.encode, "text", TOKEN_IDS_TYPE, MAX_BATCH_BYTES
    )
    return docs.withColumn("token_ids", token_ids)


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column. Null and unknown ids are skipped; invalid UTF-8 becomes U+FFFD."""
    token_ids = col("token_ids").try_cast("array<int>")
    return df.withColumn(
        "decoded",
        kernel_column(df.sparkSession, vocabulary.decode, token_ids, pa.string()),
    )


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Apply ``encode`` and then ``decode`` in a single Python worker call."""
    result_col = kernel_column(
        docs.sparkSession,
        vocabulary.round_trip,
        "text",
        _ROUND_TRIP_TYPE,
        MAX_BATCH_BYTES,
    )
    return with_derived_columns(
        docs,
        result_col,
        lambda result: {name: result[name] for name in _ROUND_TRIP_TYPE.names},
    )


def _byte_alphabet() -> list[str]:
    """Return the character for each byte: itself if visible in Latin-1, otherwise the next unused one from U+0100."""
    substitutes = map(chr, range(0x100, 0x200))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in map(chr, range(256))
    ]


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, unsupported_options))
        or any(
            token.get(flag)
            for token in config["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        )
    ):
        raise ValueError("only plain byte-level BPE vocabularies are supported")
