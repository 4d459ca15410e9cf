"""Piece tables (Crowley, 1998): texts represented as arrays of descriptors over immutable buffers.

A descriptor is a struct (`buffer`, `start`, `size`) that references a range of UTF-8 bytes in
either the document's text or the sentinel buffer shared by all documents. Splitting and reordering
only modify descriptors, so their cost is independent of text length.
"""

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

TEXT, SENTINELS = 0, 1


def make_piece(buffer: Column | int, start: Column | int, size: Column | int) -> Column:
    """Build a piece descriptor. `start` is a zero-based byte offset."""
    fields = {"buffer": buffer, "start": start, "size": size}
    return F.struct(
        *(F.lit(value).cast("int").alias(name) for name, value in fields.items())
    )


def whole(text: Column) -> Column:
    """Return a piece table with a single piece covering the entire text."""
    return F.array(make_piece(TEXT, 0, F.octet_length(text)))


def cut(pieces: Column, index: int, size: Column) -> Column:
    """Return the table with the piece at `index` split in two after `size` bytes."""

    def split_piece(piece: Column, position: Column) -> Column:
        head = make_piece(piece["buffer"], piece["start"], size)
        tail = make_piece(piece["buffer"], piece["start"] + size, piece["size"] - size)
        return F.when(position == index, F.array(head, tail)).otherwise(F.array(piece))

    return F.flatten(F.transform(pieces, split_piece))


def permute(pieces: Column, order: list[int]) -> Column:
    """Select and reorder pieces by the indices in `order`."""
    return F.transform(F.lit(order), lambda index: pieces[index])


def invert_permutation(order: list[int]) -> list[int]:
    """Return the inverse of the permutation `order`."""
    return sorted(range(len(order)), key=order.__getitem__)


def content(piece: Column, text: Column, sentinels: bytes) -> Column:
    """Return the text referenced by a piece descriptor."""
    buffer = F.when(piece["buffer"] == TEXT, text.cast("binary")).otherwise(
        F.lit(sentinels)
    )
    return F.substring(buffer, piece["start"] + 1, piece["size"]).cast("string")


def render(pieces: Column, text: Column, sentinels: bytes) -> Column:
    """Concatenate the contents of all pieces into a single string."""
    return F.array_join(
        F.transform(pieces, lambda piece: content(piece, text, sentinels)), ""
    )


def digest(pieces: Column, text: Column, sentinels: bytes) -> Column:
    """Compute the hex SHA-256 of the `render` output incrementally, without materializing it."""

    @F.arrow_udf("string")
    def hash_pieces(tables: pa.Array, texts: pa.Array) -> pa.Array:
        digests = []
        for table, doc in zip(tables.to_pylist(), texts):
            buffers = {TEXT: memoryview(doc.as_buffer()), SENTINELS: sentinels}
            hasher = sha256()
            for piece in table:
                hasher.update(
                    buffers[piece["buffer"]][
                        piece["start"] : piece["start"] + piece["size"]
                    ]
                )
            digests.append(hasher.hexdigest())
        return pa.array(digests, pa.string())

    return hash_pieces(pieces, text.cast("binary"))
