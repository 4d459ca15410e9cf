"""SentencePiece encoding and decoding. Encoding uses a lookup table of distinct chunks.

SentencePiece replaces each space with a word boundary marker. If no piece has a marker after a
non-marker character, text can be split before each run of markers without changing its
tokenization. Each distinct chunk in the corpus is then tokenized once, and its token IDs are joined
back to every occurrence.
"""

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from hashlib import sha256
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from fundamill.errors import UsageError
from fundamill.llm.arrays import to_list_array, lengths_to_offsets, string_bytes
from fundamill.llm.frames import doc_id, valid_utf8_text
from fundamill.llm.word_blocks import BLOCK_BYTES, Block, WordBlocks, iter_blocks

DEFAULT_MODEL = "piece_bpe_32k.model"
WORD_BOUNDARY_MARKER = "▁"

_CHUNKS_PER_BATCH = 2**17
# Protobuf keeps the last value of a field, so appending these bytes overrides `normalizer_spec`:
# they clear `precompiled_charsmap` and disable `add_dummy_prefix` and `remove_extra_whitespaces`.
_IDENTITY_NORMALIZER_SPEC = bytes.fromhex("1a06 1200 1800 2000")


@dataclass(frozen=True)
class PieceModel:
    """A serialized SentencePiece model, shipped with tasks so executors need no file access."""

    proto: bytes

    @classmethod
    def load(cls, path: str | Path | None = None) -> "PieceModel":
        """Load a model file, defaulting to `DEFAULT_MODEL` in the `TOKENIZER_DIR` directory."""
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise UsageError(
                "Give the path of a SentencePiece model, or set TOKENIZER_DIR."
            )
        return cls(
            Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)).read_bytes()
        )

    def processor(self) -> SentencePieceProcessor:
        """Create a new processor for this model."""
        return SentencePieceProcessor(model_proto=self.proto)

    def chunks(self, texts: pa.StringArray) -> pa.ListArray:
        """Normalize texts with this model and split them into chunks with `split_at_markers`."""
        normalized = (self._normaliser.normalize(text.as_py()) for text in texts)
        return split_at_markers(pa.array(normalized, pa.string()))

    @cached_property
    def _normaliser(self) -> SentencePieceProcessor:
        return self.processor()


def crosses_marker(piece: str) -> bool:
    """Return whether a piece spans a word boundary."""
    return WORD_BOUNDARY_MARKER in piece.lstrip(WORD_BOUNDARY_MARKER)


def split_at_markers(texts: pa.StringArray) -> pa.ListArray:
    """Split normalized texts before each run of word boundary markers."""
    data, text_offsets = string_bytes(texts)
    first_byte, second_byte, third_byte = WORD_BOUNDARY_MARKER.encode()
    markers = np.flatnonzero(data == first_byte)
    markers = markers[
        (data[markers + 1] == second_byte) & (data[markers + 2] == third_byte)
    ]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[markers] = True
    is_boundary[markers + 3] = False
    is_boundary[text_offsets] = True
    offsets = np.flatnonzero(is_boundary).astype(np.int32)
    chunks = pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
    return to_list_array(chunks, np.diff(np.searchsorted(offsets, text_offsets)))


class ChunkTable:
    """One shard of the chunk-to-token-ID lookup table. Chunks are tokenized on first lookup."""

    def __init__(self, model: PieceModel):
        # Disable normalization: chunks are already normalized and include their markers.
        self.processor = PieceModel(model.proto + _IDENTITY_NORMALIZER_SPEC).processor()
        self.ids: dict[bytes, bytes] = {}

    def answer(self, chunks: list[bytes]) -> pa.ListArray:
        """Return the token IDs for each of the given distinct chunks."""
        if uncached := [chunk for chunk in chunks if chunk not in self.ids]:
            encoded = self.processor.encode(uncached, num_threads=1)
            self.ids.update(
                zip(uncached, (np.array(ids, np.int32).tobytes() for ids in encoded))
            )
        packed_ids = [self.ids[chunk] for chunk in chunks]
        lengths = np.fromiter(map(len, packed_ids), np.int64, len(packed_ids)) // 4
        return to_list_array(np.frombuffer(b"".join(packed_ids), np.int32), lengths)


def _ids_by_position(
    block: Block, bos_eos_ids: tuple[int, int] | None
) -> Iterator[pa.RecordBatch]:
    """Reassemble the token IDs of each document in a block, yielding small batches."""
    doc_offsets = lengths_to_offsets(block.lengths)
    _, batch_starts = np.unique(
        doc_offsets[:-1] // _CHUNKS_PER_BATCH, return_index=True
    )
    for start, end in pairwise([*batch_starts, len(block.lengths)]):
        chunk_tokens = block.answers.take(
            block.codes[doc_offsets[start] : doc_offsets[end]]
        )
        ids = chunk_tokens.flatten().to_numpy().astype(np.int32)
        offsets = chunk_tokens.offsets.to_numpy()[
            doc_offsets[start : end + 1] - doc_offsets[start]
        ]
        lengths = np.diff(offsets)
        if bos_eos_ids:
            ids = np.insert(
                ids, np.repeat(offsets, 2)[1:-1], np.tile(bos_eos_ids, len(lengths))
            )
            lengths += 2
        yield pa.record_batch(
            {
                "doc_id": block.rows["doc_id"][start:end],
                "ids": to_list_array(ids, lengths),
            }
        )


def _decode_token_ids(
    processor: SentencePieceProcessor, id_lists: pa.ListArray
) -> Iterator[str | None]:
    for ids in id_lists:
        yield processor.decode(ids.values.to_numpy().tolist()) if ids.is_valid else None


def _with_digests(
    batch: pa.RecordBatch, processor: SentencePieceProcessor
) -> pa.RecordBatch:
    digest_inputs = {
        "ids_sha256": (
            ids.values.to_numpy().astype("<u4").tobytes() for ids in batch["ids"]
        ),
        "decoded_sha256": (
            text.encode() for text in _decode_token_ids(processor, batch["ids"])
        ),
    }
    for name, values in digest_inputs.items():
        batch = batch.append_column(
            name, pa.array([sha256(value).hexdigest() for value in values])
        )
    return batch


def encode(
    docs: DataFrame,
    model: PieceModel,
    add_bos_eos: bool = True,
    block_bytes: int = BLOCK_BYTES,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each row of `docs(doc_id, text)` with SentencePiece, returning `doc_id` and `ids`.

    If `add_bos_eos` is set, each sequence is wrapped in BOS and EOS tokens. If `round_trip` is set,
    the IDs are decoded in the same pass and two digest columns are added: `ids_sha256` (the IDs as
    little-endian 32-bit integers) and `decoded_sha256` (the decoded text).

    Null or empty texts produce no content tokens, and texts and words are never truncated. Null
    document IDs and duplicate rows are preserved, and empty input produces an empty result. Raises
    `UsageError` if the model has pieces that span word boundaries.
    """
    processor = model.processor()
    if any(map(crosses_marker, processor.id_to_piece(list(range(len(processor)))))):
        raise UsageError(
            "This model has pieces that span words, so texts can't be cut in chunks."
        )
    bos_eos_ids = (processor.bos_id(), processor.eos_id()) if add_bos_eos else None
    if bos_eos_ids and min(bos_eos_ids) < 0:
        raise UsageError("This model has no begin or no end id.")

    def assemble_documents(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        decoder = model.processor()
        for block in iter_blocks(batches):
            for batch in _ids_by_position(block, bos_eos_ids):
                yield _with_digests(batch, decoder) if round_trip else batch

    blocks = WordBlocks.of(
        docs.select(doc_id(), valid_utf8_text()), model.chunks, block_bytes
    )
    joined = blocks.join(lambda: ChunkTable(model))
    digest_fields = ", ids_sha256 STRING, decoded_sha256 STRING" if round_trip else ""
    return joined.table.mapInArrow(
        assemble_documents, f"doc_id LONG, ids ARRAY<INT>{digest_fields}"
    )


def decode(ids: Column | str, model: PieceModel) -> Column:
    """Decode an array of SentencePiece token IDs to text. Null input returns null."""

    @F.arrow_udf("string")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = model.processor()
        for id_lists in batches:
            yield pa.array(_decode_token_ids(processor, id_lists), pa.string())

    return decode_batches(ids)
