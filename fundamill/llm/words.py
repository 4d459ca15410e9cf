"""Fast normalization of Arrow strings before tokenization."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fundamill.llm.arrays import string_bytes


def replace_separators(texts: pa.StringArray, keep_digits: bool) -> pa.StringArray:
    """Lowercase the texts and replace each non-word character with a space.

    Words consist of letters, the combining marks that follow them, and optionally digits. Character
    positions are preserved. ASCII uses a byte translation table, which is much faster than a regex.
    """
    digits = r"\pN" if keep_digits else ""
    lowered = pc.replace_substring_regex(
        pc.utf8_lower(texts), rf"[^\x00-\x7F\pL\pM{digits}]", " "
    )
    is_word_char = bytes.isalnum if keep_digits else bytes.isalpha
    table = bytes(
        byte if byte > 0x7F or is_word_char(bytes([byte])) else 0x20
        for byte in range(256)
    )
    data, offsets = string_bytes(lowered)
    translated = pa.py_buffer(data.tobytes().translate(table))
    cleaned = pa.StringArray.from_buffers(len(texts), pa.py_buffer(offsets), translated)
    return _replace_orphan_marks(cleaned)


def _replace_orphan_marks(texts: pa.StringArray) -> pa.StringArray:
    """Replace combining marks with no base letter (e.g. emoji variation selectors) with spaces."""
    if not pc.any(pc.match_substring_regex(texts, r"(?:^| )\pM")).as_py():
        return texts
    tokens = pc.split_pattern(texts, " ")
    words = pc.replace_substring_regex(tokens.values, r"^\pM+", "")
    n_removed = np.subtract(pc.utf8_length(tokens.values), pc.utf8_length(words))
    padded = pc.binary_join_element_wise(
        pc.binary_repeat(" ", pa.array(n_removed)), words, ""
    )
    return pc.binary_join(pa.ListArray.from_arrays(tokens.offsets, padded), " ")
