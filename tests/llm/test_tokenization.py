import random

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from fundamill.errors import UsageError
from fundamill.llm import tokenization
from fundamill.llm.word_blocks import WordBlocks, iter_blocks
from tests.helpers import create_dataframe, sorted_rows
from tests.llm.corpus import documents, sort_rows, generate_text

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "a  b   c" + " " * 40 + "d ",
    "▁ ▁▁x▁",
    "\n\tindented\r\n",
    "<s> </s> <unk> <0x0A>",
    "日本語のテキスト 🙂🙂 e\u0301\x00\ufffd",
    "x" * 50_000,
    generate_text(1, 150_000),
]


@pytest.fixture(scope="module")
def model():
    return tokenization.PieceModel.load()


@pytest.mark.parametrize(("add_ends", "block_bytes"), [(True, 300), (False, 1 << 20)])
def test_encode_and_decode_match_sentencepiece(spark, model, add_ends, block_bytes):
    rng = random.Random(2)
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices("ab  \n▁é.", k=size)) for size in range(60)
    ]
    rows = [*enumerate(texts), (None, "no id"), (7, "twice"), (7, "twice")]
    encoded_df = tokenization.encode(
        documents(spark, rows), model, add_ends, block_bytes
    )
    result_df = encoded_df.withColumn("decoded", tokenization.decode("ids", model))
    processor = model.processor()
    expected_ids = processor.encode(
        [text or "" for _, text in rows], add_bos=add_ends, add_eos=add_ends
    )
    assert sorted_rows(result_df) == sort_rows(
        (doc_id, ids, processor.decode(ids))
        for (doc_id, _), ids in zip(rows, expected_ids)
    )


def test_encode_handles_empty_input_and_null_text(spark, model):
    assert tokenization.encode(documents(spark, []), model).collect() == []
    assert sorted_rows(tokenization.encode(documents(spark, [(1, None)]), model)) == [
        (1, [1, 2])
    ]


def test_null_ids_decode_to_null(spark, model):
    ids_df = create_dataframe(spark, [(None,), ([],)], "ids ARRAY<INT>")
    assert sorted_rows(ids_df.select(tokenization.decode("ids", model))) == [
        (None,),
        ("",),
    ]


def test_texts_are_split_before_each_run_of_markers():
    chunks = tokenization.split_at_markers(pa.array(["▁a▁▁b▁", "", "▁c", "d—e"]))
    assert chunks.to_pylist() == [["▁a", "▁▁b", "▁"], [], ["▁c"], ["d—e"]]


def test_rejects_model_with_piece_spanning_words(spark, model):
    piece = "of▁the".encode()
    serialized_piece = bytes([0x0A, len(piece) + 2, 0x0A, len(piece)]) + piece
    with pytest.raises(UsageError, match="span words"):
        invalid_model = tokenization.PieceModel(model.proto + serialized_piece)
        tokenization.encode(documents(spark, []), invalid_model)


def test_join_routes_each_word_to_one_shard_without_shuffling_blocks(spark):
    class ShardTagger:
        def __init__(self):
            self.number = random.SystemRandom().getrandbits(40)

        def answer(self, words):
            return pa.array([[self.number]] * len(words))

    docs_df = documents(spark, [(n, generate_text(n, 50)) for n in range(40)]).select(
        "doc_id", "text"
    )
    blocks = WordBlocks.of(docs_df, lambda texts: pc.split_pattern(texts, " "), 1000)
    joined_df = blocks.join(ShardTagger).table
    words_by_block = {
        block.number: block.words
        for block in iter_blocks(blocks.table.toArrow().to_batches())
    }
    word_shards = {
        (word, shard)
        for block in iter_blocks(joined_df.toArrow().to_batches())
        for word, (shard,) in zip(
            words_by_block[block.number], block.answers.to_pylist(), strict=True
        )
    }
    assert (
        len(word_shards)
        == len(dict(word_shards))
        > len({shard for _, shard in word_shards})
        > 5
    )
    assert "Bucketed: true" in joined_df._jdf.queryExecution().executedPlan().toString()
