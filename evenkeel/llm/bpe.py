"""BPE encoding and decoding. Frequent words are looked up in a compiled lexicon; the rest go through exact BPE merges.

Supports ``tokenizer.json`` files that drop whitespace, lowercase the text and use an end-of-word suffix. With these
tokenizers a word's token ids do not depend on its neighbours, so lexicon lookups are exact.
"""

import hashlib
import json
import uuid
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenkeel.llm.arrays import (
    to_list_array,
    unpack_binary_array,
    unpack_list_array,
    segment_sums,
)
from evenkeel.llm.batches import with_arrow_columns
from evenkeel.llm.merges import MergeTable
from evenkeel.llm.transducer import Transducer
from evenkeel.llm.vocabulary import collect_frequent_words, split_words, word_counts
from evenkeel.sources.folders import MetadataFolder
from evenkeel.sources.scratch import ScratchFolder

# A byte-level vocabulary maps these bytes to the character with the same code point. The remaining bytes map, in
# order, to code points starting at U+0100.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_OF_CHARACTER = {chr(byte): byte for byte in PRINTABLE_BYTES} | {
    chr(0x100 + index): byte
    for index, byte in enumerate(sorted(set(range(256)) - set(PRINTABLE_BYTES)))
}

SUPPORTED_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
WORDS_PER_MERGE = 16_384


class Vocabulary:
    """Tokens and merge rules loaded from the tokenizer file at ``path``. Only the driver needs access to the file."""

    def __init__(self, path: str):
        content = Path(path).read_bytes()
        config = json.loads(content)
        if not _is_supported(config):
            raise ValueError(
                f"{path} is not a lower-casing, byte-level BPE tokenizer with word ends."
            )
        model = config["model"]
        split_config = config["pre_tokenizer"]["pretokenizers"][0]
        ids = model["vocab"]
        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        id_to_token = {
            token_id: token for token, token_id in (ids | special_tokens).items()
        }
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        characters = sorted(BYTE_OF_CHARACTER, key=BYTE_OF_CHARACTER.get)

        self.version = f"{Path(path).stem}@{hashlib.sha256(content).hexdigest()[:8]}"
        self.word_end = model["end_of_word_suffix"]
        self.tokens = [
            id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)
        ]
        self._merges = MergeTable(
            np.array(
                [(ids[a], ids[b], ids[a + b]) for a, b in pairs], np.int64
            ).reshape(-1, 3)
        )
        self._byte_ids = np.array([ids[character] for character in characters])
        self._last_byte_ids = np.array(
            [ids[character + self.word_end] for character in characters]
        )
        self._specials = special_tokens
        self._pattern = split_config["pattern"]["Regex"]

    def encode_words(self, words: list[str]) -> pa.ListArray:
        """Encode each word to token ids by applying BPE merges, in chunks that fit the CPU cache."""
        pre_tokenize = self._splitter()
        chunks = (
            words[start : start + WORDS_PER_MERGE]
            for start in range(0, len(words) + 1, WORDS_PER_MERGE)
        )
        return pa.concat_arrays(
            [self._merge_pieces(list(map(pre_tokenize, chunk))) for chunk in chunks]
        )

    def spelling(self, token: str) -> bytes:
        """Return the bytes a token represents, with a space marking the end of a word."""
        if token in self._specials:
            return f"{token} ".encode()
        stripped = token.removesuffix(self.word_end)
        return bytes(map(BYTE_OF_CHARACTER.get, stripped)) + b" " * (stripped != token)

    def _splitter(self):
        """Build a function that pre-tokenizes a word into normalised pieces. Special tokens get a leading space."""
        special_pattern = (
            "|".join(map(regex.escape, sorted(self._specials, key=len, reverse=True)))
            or "(?!)"
        )
        # Text below U+0300 is already in NFC and behaves the same in all Unicode versions. Other text needs the
        # Unicode tables of the tokenizers library to match its output exactly.
        slow_path_re = regex.compile(rf"[^\x00-\u02ff]|{special_pattern}")
        special_re = regex.compile(f"({special_pattern})")
        find_pieces = regex.compile(self._pattern).findall
        normalizer = tokenizers.normalizers.Sequence(
            [tokenizers.normalizers.NFC(), tokenizers.normalizers.Lowercase()]
        )
        splitter = tokenizers.pre_tokenizers.Split(
            tokenizers.Regex(self._pattern), "removed", invert=True
        )

        def pre_tokenize(word: str) -> list[str]:
            if not slow_path_re.search(word):
                return find_pieces(word.lower())
            pieces = []
            for part in special_re.split(word):
                if part in self._specials:
                    pieces.append(f" {part}")
                else:
                    pieces.extend(
                        piece
                        for piece, _ in splitter.pre_tokenize_str(
                            normalizer.normalize_str(part)
                        )
                    )
            return pieces

        return pre_tokenize

    def _merge_pieces(self, pieces_by_word: list[list[str]]) -> pa.ListArray:
        pieces = pa.array(list(chain.from_iterable(pieces_by_word)), pa.string())
        is_special = pc.starts_with(pieces, " ").to_numpy(zero_copy_only=False)
        special_ids = [
            [self._specials[piece[1:]]]
            for piece in pieces.filter(is_special).to_pylist()
        ]
        data, offsets = unpack_binary_array(pieces.filter(~is_special))
        ids = self._byte_ids[data]
        last_byte_indices = offsets[1:] - 1
        ids[last_byte_indices] = self._last_byte_ids[data[last_byte_indices]]
        merged = to_list_array(*self._merges.apply(ids, np.diff(offsets)))
        n_pieces = np.fromiter(map(len, pieces_by_word), np.int64)
        return _concat_lists(
            _interleave_lists(is_special, pa.array(special_ids, merged.type), merged),
            n_pieces,
        )


class Encoder:
    """BPE encoder with a precomputed lexicon of up to ``lexicon_words`` of the most frequent words in ``corpus``.

    The corpus affects only encoding speed, never the token ids. The lexicon is written to the shared folder and
    distributed by Spark to every executor, including replacements for lost ones. Tasks memory-map the file.
    """

    def __init__(
        self, vocabulary: Vocabulary, corpus: DataFrame, lexicon_words: int = 200_000
    ):
        spark = corpus.sparkSession
        with ScratchFolder(spark, "word-counts") as scratch:
            repeated_words = scratch.table(
                word_counts(corpus).filter("n > 1 AND is_valid_utf8(word)")
            )
            words = collect_frequent_words(repeated_words, lexicon_words)[
                "word"
            ].to_pylist()
        lexicon = Transducer.compile(
            dict(zip(words, vocabulary.encode_words(words).to_pylist()))
        )
        self.vocabulary = vocabulary
        self.file_name = f"lexicon-{uuid.uuid4().hex}.arrow"
        folder = ScratchFolder(spark, "lexicon").path
        MetadataFolder(spark, folder).write(self.file_name, lexicon.to_bytes())
        spark.sparkContext.addFile(f"{folder}/{self.file_name}")

    def encode(self, documents: DataFrame) -> DataFrame:
        """Replace the ``text`` column of ``documents`` with an ``ids`` column of token ids.

        No tokens are added and there is no truncation or padding. Special tokens that appear literally in the text map
        to their ids. Null or blank text yields an empty list, and invalid UTF-8 is treated as U+FFFD. Every row is
        encoded regardless of its other columns.
        """
        vocabulary = self.vocabulary
        file_name = self.file_name

        def encode_batch(batch: pa.RecordBatch) -> list:
            words = split_words(batch["text"])
            in_lexicon, lexicon_ids = Transducer.mapped(
                SparkFiles.get(file_name)
            ).look_up(words.distinct)
            merged_ids = vocabulary.encode_words(
                words.distinct.filter(~in_lexicon).to_numpy(False).tolist()
            )
            return [
                _concat_lists(
                    _interleave_lists(in_lexicon, lexicon_ids, merged_ids).take(
                        words.codes
                    ),
                    words.lengths,
                )
            ]

        sanitized = documents.withColumn("text", F.make_valid_utf8("text"))
        return with_arrow_columns(
            sanitized, "text", "ids array<int>", encode_batch, dropped=["text"]
        )


def decode(ids: Column, vocabulary: Vocabulary, readable: bool = False) -> Column:
    """Decode token ``ids`` to text. The vocabulary is a literal in the query plan, so no Python worker is needed.

    By default the raw tokens are joined by spaces, matching a tokenizer file with no decoder. If ``readable`` is set,
    the normalised words are joined by spaces instead. A null array is treated as empty, and null or unknown ids are
    skipped.
    """

    def lookup_and_concat(entries: list[str | None], separator: str) -> Column:
        lookup = F.from_json(F.lit(json.dumps(entries)), "array<string>")
        return F.concat_ws(
            separator, F.transform(ids, lambda token_id: F.get(lookup, token_id))
        )

    if not readable:
        return lookup_and_concat(vocabulary.tokens, " ")
    hex_text = lookup_and_concat(
        [token and vocabulary.spelling(token).hex() for token in vocabulary.tokens], ""
    )
    return F.rtrim(F.make_valid_utf8(F.unhex(hex_text).cast("string")))


def _interleave_lists(
    mask: np.ndarray, first: pa.ListArray, second: pa.ListArray
) -> pa.ListArray:
    """Take the next list from ``first`` where ``mask`` is true, and from ``second`` otherwise."""
    indices = np.where(mask, np.cumsum(mask), len(first) + np.cumsum(~mask)) - 1
    return pa.concat_arrays([first, second]).take(indices)


def _concat_lists(lists: pa.ListArray, group_sizes: np.ndarray) -> pa.ListArray:
    """Concatenate consecutive lists in groups of ``group_sizes``."""
    values, lengths = unpack_list_array(lists)
    return to_list_array(values, segment_sums(lengths, group_sizes))


def _is_supported(config: dict) -> bool:
    match config:
        case {
            "normalizer": {"normalizers": normalizers},
            "pre_tokenizer": {
                "pretokenizers": [
                    {
                        "type": "Split",
                        "pattern": {"Regex": pattern},
                        "behavior": "Removed",
                        "invert": True,
                    },
                    {
                        "type": "ByteLevel",
                        "add_prefix_space": False,
                        "use_regex": False,
                    },
                ]
            },
            "model": {"type": "BPE", "end_of_word_suffix": str()} as model,
            "added_tokens": added_tokens,
        }:
            unsupported_options = [
                model.get(name)
                for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
            ]
            unsupported_options += [
                token[name]
                for token in added_tokens
                for name in ("normalized", "single_word")
            ]
            drops_spaces = not regex.search(
                r"\s", "".join(regex.findall(pattern, " a 1 . "))
            )
            return (
                normalizers == SUPPORTED_NORMALIZERS
                and drops_spaces
                and not any(unsupported_options)
            )
    return False
