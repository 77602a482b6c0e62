"""Where the tokenizers' vocabularies are, and how their files are read."""

import base64
import os

END_OF_TEXT = "<|endoftext|>"
# How the makers of the byte-level vocabulary split text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer_folder(folder: str | None = None) -> str:
    """``folder``, or what the environment variable TOKENIZER_DIR names."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError("give the folder of tokenizer files or set TOKENIZER_DIR")
    return folder


def rank_file(folder: str | None = None) -> str:
    """The byte-level vocabulary: on every line a token in base64 and its rank."""
    return os.path.join(tokenizer_folder(folder), "byte_bpe_50k.tiktoken")


def piece_file(folder: str | None = None) -> str:
    """The vocabulary of pieces, as a SentencePiece model."""
    return os.path.join(tokenizer_folder(folder), "piece_bpe_32k.model")


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
