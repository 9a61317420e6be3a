"""Load public byte-level vocabularies from rank files."""

import base64
import os
from pathlib import Path

MULTILINGUAL_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Read a token-to-rank mapping from a file of `<base64> <rank>` lines.

    The file is read on the driver. `path` defaults to the multilingual vocabulary in the
    directory given by the TOKENIZER_DIR environment variable.
    """
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError("Give the path of a rank file, or set TOKENIZER_DIR.")
        path = f"{os.environ['TOKENIZER_DIR']}/{MULTILINGUAL_RANKS_FILE}"
    entries = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            f"{path} lacks some single bytes, so it cannot spell every text."
        )
    return ranks
