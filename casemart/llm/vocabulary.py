"""Load the merges, pre-tokenization rules and tokens of a BPE vocabulary in the ``tokenizers`` JSON format."""

import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from casemart.llm import arrays

# The format encodes bytes as characters: printable Latin-1 bytes map to themselves, the rest to U+0100 and up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODE_POINT_TO_BYTE = {byte: byte for byte in _PRINTABLE_BYTES} | dict(
    enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), 0x100)
)
# Pre-tokenization patterns for the two supported variants: one keeps leading whitespace, the other drops it.
_SPACED_WORDS = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_BARE_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"
# Latin letters and common punctuation are classified and normalized identically by every Unicode version in use.
_MAY_NEED_NORMALIZATION = r"[^\x00-ɏ‐-‧]"
# Fast path: most chunks are a single word in which only A-Z may need lowercasing.
_ONE_WORD = r"^ ?[A-Za-zß-öø-ÿ]+$"
_PROBE_TEXT = "We'll  add 1234\tapples,\n\n   ÉTÉ?! I'M done. "


class Vocabulary:
    """A byte-level BPE vocabulary that either preserves case and whitespace, or lowercases and marks word endings.

    The file is read on the driver. Raises ``ValueError`` for any other kind of tokenizer.
    """

    def __init__(self, path: str | Path):
        raw_json = Path(path).read_text(encoding="utf-8")
        config = json.loads(raw_json)
        tokenizer = Tokenizer.from_str(raw_json)
        model = config["model"]
        _require(model["type"] == "BPE", "a BPE model")
        _require(
            not any(
                map(
                    model.get, ("dropout", "continuing_subword_prefix", "ignore_merges")
                )
            ),
            "plain merges",
        )
        for token in config["added_tokens"]:
            has_match_options = any(
                map(token.get, ("single_word", "lstrip", "rstrip", "normalized"))
            )
            _require(
                not has_match_options and len(token["content"].split()) == 1,
                "special tokens that match literally",
            )
            _require(
                not token["content"].isalpha(),
                "special tokens that are not plain words",
            )

        token_to_id = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._read_merges(token_to_id, model["merges"], suffix)
        self._read_spellings(token_to_id | self._special, config["decoder"])

        special_pattern = (
            "|".join(map(regex.escape, sorted(self._special, key=len, reverse=True)))
            or "(?!)"
        )
        self._around_special = regex.compile(f"({special_pattern})")
        self._unusual = regex.compile(f"{_MAY_NEED_NORMALIZATION}|{special_pattern}")
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._word = regex.compile(_BARE_WORDS if suffix else _SPACED_WORDS)
        self._fold = str.lower if suffix else str
        self._is_bare = bool(suffix)
        _require(
            self._word.findall(self._fold(_PROBE_TEXT))
            == self._library_words(_PROBE_TEXT),
            "a known way to split words",
        )

    def single_words(self, chunks: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return a mask of the simple single-word chunks, which can skip ``split``, and their words."""
        is_single_word = pc.match_substring_regex(chunks, _ONE_WORD)
        words = chunks.filter(is_single_word)
        return is_single_word.to_numpy(False), (
            pc.ascii_lower(pc.ascii_ltrim(words, " ")) if self._is_bare else words
        )

    def split(self, chunks: list[str]) -> tuple[pa.Array, list[int], dict[int, int]]:
        """Pre-tokenize chunks, returning the words, each chunk's word offset, and special token ids by position.

        Each special token is replaced by a one-byte placeholder word. Chunks with characters that may vary between
        Unicode versions fall back to the tokenizer's own normalizer and pre-tokenizer.
        """
        words, offsets, special_ids = [], [0], {}
        for chunk in chunks:
            if not self._unusual.search(chunk):
                words += self._word.findall(self._fold(chunk))
            else:
                for part in self._around_special.split(chunk):
                    if part in self._special:
                        special_ids[len(words)] = self._special[part]
                    words += (
                        ["?"] if part in self._special else self._library_words(part)
                    )
            offsets.append(len(words))
        return pa.array(words, pa.string()), offsets, special_ids

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair of token ids, or -1 if the pair has no merge."""
        pair_keys = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self._pairs, pair_keys)
        return np.where(
            self._pairs[indices] == pair_keys, self._pair_ranks[indices], -1
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text. If the file has no decoder, join the raw tokens with spaces."""
        tokens = arrays.to_list_array(
            arrays.lengths_to_offsets(ids.value_lengths().to_numpy()),
            self._spellings.take(ids.flatten()),
        )
        joined = pc.binary_join(tokens, self._separator).to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())

    def _read_merges(
        self, token_to_id: dict[str, int], merges: list, suffix: str
    ) -> None:
        byte_chars = [
            chr(code)
            for code in sorted(_CODE_POINT_TO_BYTE, key=_CODE_POINT_TO_BYTE.get)
        ]
        _require(
            all(
                char in token_to_id and char + suffix in token_to_id
                for char in byte_chars
            ),
            "a token for every byte",
        )
        self.byte_ids = np.array([token_to_id[char] for char in byte_chars], np.int32)
        self.final_byte_ids = np.array(
            [token_to_id[char + suffix] for char in byte_chars], np.int32
        )

        merge_pairs = (
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        )
        self.merges = np.array(
            [
                (token_to_id[left], token_to_id[right], token_to_id[left + right])
                for left, right in merge_pairs
            ],
            np.int32,
        )
        (left, right, merged), ranks = self.merges.T, np.arange(len(merges))
        token_ranks = np.full(max(token_to_id.values()) + 1, -1)
        np.maximum.at(token_ranks, merged, ranks)
        _require(
            (np.maximum(token_ranks[left], token_ranks[right]) < ranks).all(),
            "merges that follow those of their parts",
        )
        self.waves = _assign_merge_waves(self.merges)

        pair_keys = np.append(
            left.astype(np.int64) << 32 | right, np.iinfo(np.int64).max
        )
        self._pair_ranks = np.argsort(pair_keys)
        self._pairs = pair_keys[self._pair_ranks]

    def _read_spellings(
        self, token_to_id: dict[str, int], decoder: dict | None
    ) -> None:
        _require(
            not decoder or decoder["type"] == "ByteLevel",
            "a byte-level decoder or none",
        )
        self.size = max(token_to_id.values()) + 1
        token_bytes = [b""] * self.size
        for token, token_id in token_to_id.items():
            token_bytes[token_id] = (
                _token_to_bytes(token)
                if decoder and token not in self._special
                else token.encode()
            )
        self._spellings, self._separator = pa.array(token_bytes), (
            b"" if decoder else b" "
        )

    def _library_words(self, text: str) -> list[str]:
        normalized = (
            self._normalizer.normalize_str(text)
            if self._normalizer is not None
            else text
        )
        return [
            _token_to_bytes(word).decode()
            for word, _ in self._pre_tokenizer.pre_tokenize_str(normalized)
        ]


def _assign_merge_waves(merges: np.ndarray) -> np.ndarray:
    """Return the wave index of each merge rank. A wave is a batch of consecutive merges that cannot overlap or
    depend on each other, so applying them at once is equivalent to applying them sequentially.
    """
    waves = []
    wave = 0
    left_conflicts = set()
    right_conflicts = set()
    for left, right, merged in merges.tolist():
        if left in left_conflicts or right in right_conflicts:
            wave = wave + 1
            left_conflicts = set()
            right_conflicts = set()
        left_conflicts |= {right, merged}
        right_conflicts |= {left, merged}
        waves.append(wave)
    return np.array(waves, np.int32)


def _token_to_bytes(token: str) -> bytes:
    return token.translate(_CODE_POINT_TO_BYTE).encode("latin-1")


def _require(condition: bool, expected: str) -> None:
    if not condition:
        raise ValueError(f"unsupported tokenizer file: expected {expected}")
