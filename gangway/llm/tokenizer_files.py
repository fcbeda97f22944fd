"""Tokenizer definitions in the JSON format of the ``tokenizers`` library.

Definitions are read on the driver and serialized with the tasks as strings.
"""

import os
from pathlib import Path

from tokenizers import Tokenizer


def read_definition(filename: str, folder: str | None = None) -> str:
    """Read ``filename`` from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], filename).read_text(
        encoding="utf-8"
    )


def load_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer with truncation and padding disabled.

    Parallelism is off by default so the tokenizer uses only its task's core.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer
