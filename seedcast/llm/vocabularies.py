"""Load tokenizer files. They are read once and serialised with the tasks, so executors need no local copy."""

import os
from pathlib import Path

from seedcast.errors import InputError, LimitError

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_RANKS = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"
MAX_FILE_BYTES = 64 << 20


def read_vocabulary(path: str | None, default_name: str) -> bytes:
    """Read the local tokenizer file at `path`, defaulting to `default_name` in the TOKENIZER_DIR directory."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise InputError(
            f"give the path of a tokenizer file, or set TOKENIZER_DIR to the folder of {default_name}"
        )
    file_path = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], default_name)
    if file_path.stat().st_size > MAX_FILE_BYTES:
        raise LimitError(f"{file_path} has more than {MAX_FILE_BYTES:,} bytes")
    return file_path.read_bytes()
