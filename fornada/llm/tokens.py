"""Token ids of whole texts, for a word-splitting BPE tokenizer file.

The tokenizer never joins characters across white space, and texts repeat
their words. So a text is encoded chunk by chunk between spaces, and the ids of
chunks already seen are kept. Chunks of plain Latin words, digits and ASCII
punctuation are split here and go straight to the tokenizer's model; any other
chunk goes through the whole tokenizer. Both ways give the tokenizer's own ids.
"""

from __future__ import annotations

import os
import re
from array import array

from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

#: Chunks whose ids a worker keeps before it starts afresh.
KEPT_CHUNKS = 400_000

_LATIN = "A-Za-zªµºÀ-ÖØ-öø-ÿ"
_PUNCTUATION = r"!-/:-@\[-`{-~"
_PIECES = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{_LATIN}]+|[0-9]|[{_PUNCTUATION}]+")


def tokenizer_file(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """Path of a tokenizer file; the folder defaults to the variable ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class ChunkEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        # the model reads bytes written as printable characters
        letters = ByteLevel(add_prefix_space=False, use_regex=False)
        shown = {chr(b): letters.pre_tokenize_str(chr(b))[0][0] for b in range(33, 256) if chr(b).isprintable()}
        self.letters = str.maketrans(shown)
        self.chunks: dict[str, bytes] = {"": b""}
        self.pieces: dict[str, bytes] = {}

    def _encode_piece(self, piece: str) -> bytes:
        found = array("I", [token.id for token in self.model.tokenize(piece.translate(self.letters))])
        ids = self.pieces[piece] = found.tobytes()
        return ids

    def _encode_chunk(self, chunk: str) -> bytes:
        lower = chunk.lower()
        pieces = _PIECES.findall(lower)
        # characters that no piece took, and special tokens, are the whole tokenizer's
        if len("".join(pieces)) == len(lower) and "<|" not in chunk:
            kept, encode = self.pieces.get, self._encode_piece
            ids = b"".join([i if (i := kept(piece)) is not None else encode(piece) for piece in pieces])
        else:
            ids = array("I", self.tokenizer.encode(chunk, add_special_tokens=False).ids).tobytes()
        self.chunks[chunk] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if len(self.chunks) > KEPT_CHUNKS or len(self.pieces) > KEPT_CHUNKS:
            self.chunks, self.pieces = {"": b""}, {}
        kept, encode = self.chunks.get, self._encode_chunk
        return b"".join([
            ids if (ids := kept(chunk)) is not None else encode(chunk) for chunk in text.replace("\n", " ").split(" ")
        ])
