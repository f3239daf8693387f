"""A common interface for ``tiktoken``, ``tokenizers`` and ``sentencepiece`` vocabulary files."""

import base64
import os
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import sentencepiece
import tiktoken
import tokenizers

DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"

# Pre-tokenization regex for byte-level BPE, which rank files do not include. The atomic group does
# not affect what matches, but lets all common cases be tried in one step.
_SPLIT_PATTERN = (
    r"(?>'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"
)
_END_OF_TEXT = "<|endoftext|>"

# BPE merging is slow on very long words or whitespace runs, so those are encoded in chunks of this
# many characters.
_MAX_RUN_LENGTH = 4096


@dataclass(frozen=True)
class Codec:
    """A loaded tokenizer. ``end_id`` marks the end of a document; input text never maps to it."""

    size: int
    end_id: int
    encode_part: Callable[[str], list[int]]
    decode: Callable[[list[int]], str]

    def encode_document(self, text: str | None) -> list[int]:
        """Return the token ids of ``text`` followed by ``end_id``. Null is treated as empty."""
        text, start, token_ids = text or "", 0, []
        for end in range(_MAX_RUN_LENGTH, len(text), _MAX_RUN_LENGTH):
            if len(text[end - _MAX_RUN_LENGTH : end].split(maxsplit=1)) < 2:
                token_ids += self.encode_part(text[start:end])
                start = end
        token_ids += self.encode_part(text[start:])
        token_ids.append(self.end_id)
        return token_ids


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a vocabulary file, serialized with tasks so executors need no local copy."""

    name: str
    content: bytes

    @classmethod
    def read(cls, path: str | None = None) -> "Vocabulary":
        """Read a local vocabulary file, defaulting to the multilingual one in ``TOKENIZER_DIR``."""
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        if file.suffix not in _LOADERS:
            raise ValueError(f"{file} is none of {', '.join(_LOADERS)}.")
        return cls(file.name, file.read_bytes())

    def load(self) -> Codec:
        return _LOADERS[Path(self.name).suffix](self.content)


def _load_tiktoken(content: bytes) -> Codec:
    lines = map(bytes.split, content.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    tokenizer = tiktoken.Encoding(
        "ranks", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return Codec(
        tokenizer.n_vocab + 1,
        tokenizer.n_vocab,
        tokenizer.encode_ordinary,
        tokenizer.decode,
    )


def _load_tokenizer_json(content: bytes) -> Codec:
    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    end_id = tokenizer.token_to_id(_END_OF_TEXT)
    vocab_size = tokenizer.get_vocab_size() + (end_id is None)

    def encode(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    return Codec(
        vocab_size,
        vocab_size - 1 if end_id is None else end_id,
        encode,
        tokenizer.decode,
    )


def _load_sentencepiece(content: bytes) -> Codec:
    tokenizer = sentencepiece.SentencePieceProcessor(model_proto=content)
    return Codec(
        tokenizer.vocab_size(), tokenizer.eos_id(), tokenizer.encode, tokenizer.decode
    )


_LOADERS = {
    ".tiktoken": _load_tiktoken,
    ".json": _load_tokenizer_json,
    ".model": _load_sentencepiece,
}
