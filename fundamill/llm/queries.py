"""Jobs that run the corpus operators with production settings on a directory of tables.

The input tables are `documents(doc_id, text, lang)`, `pages(page_id, url, html)` and
`benchmark(item_id, text)`. Most jobs return one row per input row and replace long values with
digests, so that results can be compared cheaply across runs or systems.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundamill.functions.columns import evaluate_once
from fundamill.llm import chat, piece_table, tokenization
from fundamill.llm.class_model import score_documents
from fundamill.llm.decontamination import mark_contaminated, split_items
from fundamill.llm.exact_dedup import mark_exact_duplicates
from fundamill.llm.html_extraction import extract_main_text
from fundamill.llm.infilling import InfillingConfig, fill_in_middle, original_pieces
from fundamill.llm.language_id import identify_language, learn_languages
from fundamill.llm.line_dedup import remove_repeated_lines
from fundamill.llm.minhash import SimilarityConfig, group_similar
from fundamill.llm.ranked_search import rank_documents
from fundamill.llm.simhash import group_near_duplicates
from fundamill.llm.url_filter import Rule, host_and_path, judge_urls, fit_segmenter
from fundamill.sources.store import Store

URL_RULES = (
    Rule("allow", "com"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)
BOILERPLATE_DOCUMENTS = 10


def is_held_out(n_folds: int) -> Column:
    """Flag rows whose `doc_id` hashes to the holdout fold. Null IDs are never held out."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % n_folds)
        .eqNullSafe(2)
        .alias("held_out")
    )


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text by removing content shared with its nearest neighbors."""
    return extract_main_text(Store(spark, data_dir).read("pages"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace differences, and mark the document to keep."""
    return mark_exact_duplicates(Store(spark, data_dir).read("documents"))


def classify_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL, using a hostname segmenter fitted on titles and paths."""
    pages = Store(spark, data_dir).read("pages")
    title = F.regexp_replace(
        F.regexp_extract("html", r"(?i)<title>([^<]*)", 1), r"&#?\w+;", " "
    )
    _, path = host_and_path(F.col("url"))
    segmenter = fit_segmenter(pages.select(F.concat_ws(" ", title, path)))
    return judge_urls(pages, segmenter, URL_RULES)


def detect_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents contaminated with a benchmark item and report the matching item."""
    store = Store(spark, data_dir)
    return mark_contaminated(
        store.read("documents"), split_items(store.read("benchmark"))
    )


def compute_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip each document through SentencePiece and hash the token IDs and decoded text."""
    documents = Store(spark, data_dir).read("documents")
    encoded = tokenization.encode(
        documents, tokenization.PieceModel.load(), round_trip=True
    )
    n_tokens = F.size("ids").cast("long").alias("n_tokens")
    return encoded.select("doc_id", n_tokens, "ids_sha256", "decoded_sha256")


def compute_document_perplexities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a class-based bigram model trained on six of seven folds."""
    return score_documents(Store(spark, data_dir).read("documents"), is_held_out(7))


def boilerplate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that occur in ten or more documents and hash the remaining text."""
    documents = Store(spark, data_dir).read("documents")
    cleaned = remove_repeated_lines(documents, BOILERPLATE_DOCUMENTS, keep_first=False)
    digest = F.sha2("text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest)


def detect_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and spans with a model trained on three of four folds."""
    documents = Store(spark, data_dir).read("documents")
    label = identify_language(learn_languages(documents.filter(~is_held_out(4))))
    return documents.select("doc_id", is_held_out(4), label.alias("label")).select(
        "doc_id",
        "held_out",
        F.col("label.lang").alias("lang_pred"),
        "label.score",
        "label.spans",
    )


def compute_simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose SimHash fingerprints are within a Hamming distance of 2."""
    return group_near_duplicates(Store(spark, data_dir).read("documents"))


def minhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose five-word shingle sets have a Jaccard similarity of at least 85%."""
    return group_similar(
        Store(spark, data_dir).read("documents"), SimilarityConfig(min_percent=85)
    )


def infilling_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply fill-in-the-middle to half the documents and hash the output and restored text."""
    config = InfillingConfig()
    transformed = fill_in_middle(Store(spark, data_dir).read("documents"), config)
    restored = original_pieces(F.col("output"), F.col("form"), config)

    def hash_pieces(pieces_col: str, text_col: str) -> Column:
        return piece_table.digest(F.col(pieces_col), F.col(text_col), config.sentinels)

    return transformed.withColumn("restored", evaluate_once(restored)).select(
        "doc_id",
        F.col("n_tokens").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        hash_pieces("pieces", "text").alias("output_sha256"),
        hash_pieces("restored", "output").alias("restored_sha256"),
    )


def best_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten documents by BM25 score for each benchmark item."""
    store = Store(spark, data_dir)
    return rank_documents(store.read("documents"), store.read("benchmark"))


def compute_conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations as windows, parse them back, and hash their turns and loss targets.

    Each digest covers a whole conversation, so unlike windowing, this audit collects each
    conversation into a single row. For long conversations, a row holds the text of only one digest.
    """
    short_parts, long_parts = map(
        _parse_windows, chat.format_short_and_long_windows(turns)
    )
    return _aggregate_digests_jointly(short_parts).unionByName(
        _aggregate_digests_separately(long_parts)
    )


def _parse_windows(windows: DataFrame) -> DataFrame:
    text = F.col("text")
    n_repeated = F.col("n_repeated")
    new_turns = F.filter(chat.parse_turns(text), lambda _, index: index >= n_repeated)
    line_break = F.lit("\n")
    lines = F.transform(
        new_turns, lambda t: F.concat(t["role"], line_break, t["text"], line_break)
    )
    return windows.select(
        "conv_id",
        F.length(text).alias("n_chars"),
        F.struct(
            "token_offset",
            lines.alias("turns"),
            F.array_join(chat.extract_targets(text, F.col("loss_spans")), "").alias(
                "targets"
            ),
        ).alias("part"),
    )


def _aggregate_digests_jointly(parts: DataFrame) -> DataFrame:
    conversations = parts.groupBy("conv_id").agg(
        F.sort_array(F.collect_list("part")).alias("parts"),
        F.sum("n_chars").alias("formatted_chars"),
    )
    all_turns = F.flatten("parts.turns")
    targets = F.array_join("parts.targets", "")
    return conversations.select(
        "conv_id",
        F.size(all_turns).cast("long").alias("n_turns"),
        F.sha2(F.array_join(all_turns, ""), 256).alias("turns_sha256"),
        F.length(targets).cast("long").alias("loss_chars"),
        F.sha2(targets, 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _aggregate_digests_separately(parts: DataFrame) -> DataFrame:
    """Like `_aggregate_digests_jointly`, but group per digest and sum the counts across windows."""
    turns = F.col("part.turns")
    targets = F.col("part.targets")

    def make_digest_input(kind: str, text: Column, size: Column) -> Column:
        return F.struct(
            F.lit(kind).alias("kind"), text.alias("text"), size.alias("size")
        )

    def pivot_value(kind: str, col_name: str) -> Column:
        return F.max(F.when(F.col("kind") == kind, F.col(col_name)))

    digest_inputs = F.array(
        make_digest_input("turns", F.array_join(turns, ""), F.size(turns)),
        make_digest_input("loss", targets, F.length(targets)),
    )
    sorted_parts = F.sort_array(F.collect_list(F.struct("token_offset", "text")))
    return (
        parts.select("conv_id", "n_chars", "part.token_offset", F.inline(digest_inputs))
        .groupBy("conv_id", "kind")
        .agg(
            F.sha2(F.array_join(sorted_parts["text"], ""), 256).alias("digest"),
            F.sum("size").alias("size"),
            F.sum("n_chars").alias("n_chars"),
        )
        .groupBy("conv_id")
        .agg(
            pivot_value("turns", "size").alias("n_turns"),
            pivot_value("turns", "digest").alias("turns_sha256"),
            pivot_value("loss", "size").alias("loss_chars"),
            pivot_value("loss", "digest").alias("loss_sha256"),
            pivot_value("turns", "n_chars").alias("formatted_chars"),
        )
    )
