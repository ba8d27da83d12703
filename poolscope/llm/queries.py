"""The operators of this package applied to a folder of tables.

Each function takes a session and the folder and returns one row per document,
page, vector, conversation or piece, with digests where the operator's own
output is long. Rows are held out by the CRC-32 of their id, so that held-out
results are the same in every run.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from poolscope.llm import chat, decontaminate, personal_data
from poolscope.llm.embeddings import similar_vectors
from poolscope.llm.language import fit_languages, identify_languages
from poolscope.llm.language_model import score_corpus
from poolscope.llm.lexical_search import rank_documents
from poolscope.llm.licenses import scan_licenses
from poolscope.llm.main_text import extract_main_text
from poolscope.llm.near_duplicates import near_duplicates
from poolscope.llm.packing import pack_documents
from poolscope.llm.token_counts import count_tokens
from poolscope.sources.tables import read_table


def _part(column: str, parts: int) -> Column:
    return F.crc32(F.col(column).cast("string").cast("binary")) % parts


def embedding_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Vectors linked at a cosine of 0.9, with the component each belongs to."""
    return similar_vectors(read_table(spark, root, "embeddings"), cosine=0.9)


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices of every document."""
    return scan_licenses(read_table(spark, root, "documents"))


def page_text(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(read_table(spark, root, "pages"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(_part("doc_id", 4) == 2, F.lit(False))
    model = fit_languages(docs.where(~held_out))
    found = identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score",
                        F.size("spans").cast("bigint").alias("n_spans"))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Places of personal data in every document."""
    found = personal_data.find_personal_data(read_table(spark, root, "documents").select("doc_id", "text"))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    counts = [count(kind) for kind in personal_data.BASE_KINDS]
    base = F.filter("spans", lambda s: s["kind"].isin(*personal_data.BASE_KINDS))
    return found.select("doc_id", *counts, F.sha2(personal_data.as_text(base), 256).alias("base_sha256"),
                        personal_data.as_text(F.col("spans")).alias("spans"))


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages in every document, and whether they make up a twentieth of it."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = decontaminate.find_benchmark_text(docs, read_table(spark, root, "benchmark"))
    items = F.array_distinct(F.transform("matches", lambda m: m["item_id"]))
    return found.select("doc_id", "n_words", "n_hit", F.size(items).cast("bigint").alias("n_items"),
                        F.sha2(F.array_join(F.array_sort(items), ","), 256).alias("items_sha256"),
                        decontaminate.is_contaminated().alias("contaminated"))


def _tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_sequences(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Every piece of every document in sequences of 2048 tokens.

    ``tokenizer`` defaults to byte_bpe_50k.json in the folder TOKENIZER_DIR."""
    pieces = pack_documents(read_table(spark, root, "documents"), tokenizer or _tokenizer(), capacity=2048)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def token_counts(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """How many tokens every document has, and whether that is more than 1024; ``tokenizer`` as above."""
    return count_tokens(read_table(spark, root, "documents"), tokenizer or _tokenizer(), limit=1024)


def document_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Documents that share four fifths of their runs of four words, with their groups."""
    return near_duplicates(read_table(spark, root, "documents"), shingle=4, percent=80)


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log-probability of every document under models of nine tenths of the corpus."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    held_out = F.coalesce(_part("doc_id", 10) == 0, F.lit(False))
    scored = score_corpus(docs, docs.where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score", "bits_per_byte")


def chat_texts(conversations: DataFrame) -> DataFrame:
    """Formatted conversations, described by what is read back from the output."""
    texts = chat.format_chat(chat.canonical_turns(conversations))
    read = texts.withColumn("turns", chat.read_turns(F.col("formatted")))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = chat.loss_text(F.col("turns"))
    return read.select("conv_id", F.size("turns").cast("bigint").alias("n_turns"),
                       F.sha2(said, 256).alias("turns_sha256"),
                       F.length(loss).cast("bigint").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"),
                       F.length("formatted").cast("bigint").alias("formatted_chars"))


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that share the most, and the rarest, words with each benchmark item."""
    return rank_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"), top=10)
