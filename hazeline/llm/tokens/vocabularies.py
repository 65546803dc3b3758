"""Tokenizer file loading. Files are read on the driver and shipped to the executors with the job."""

import os
from pathlib import Path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def read_tokenizer_file(path: str) -> bytes:
    """Read a tokenizer file. Relative paths resolve against the ``TOKENIZER_DIR`` environment variable, if set."""
    return Path(os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), path).read_bytes()
