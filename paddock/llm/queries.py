"""The operators applied to the whole corpus tables, each as ``(spark, data_dir) -> DataFrame``.

Texts and ids are returned as digests, so that a result can be compared without moving
the corpus.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.bpe import bpe_encode
from paddock.llm.embedding_dedup import embedding_near_duplicates
from paddock.llm.html_text import extract_text
from paddock.llm.language import fit_language, predict_language
from paddock.llm.mixing import mix_sources
from paddock.llm.nearest import nearest_neighbours
from paddock.llm.ngram_join import ngram_jaccard_join
from paddock.llm.quality import fit_quality, score_quality
from paddock.llm.secrets import KINDS, scan_secrets, span_text
from paddock.llm.tables import corpus_table
from paddock.llm.token_files import read_token_ids, write_token_ids
from paddock.llm.url_filter import ALLOW, BLOCK, judge_pages
from paddock.session import checkpoint_dir

QUALITY_THRESHOLD = 0.3
URL_RULES = ((BLOCK, "net", "/"), (ALLOW, "example.net", "/en/"), (BLOCK, "example.com", "/de/"), (ALLOW, "org", "/fr/"))


def tokenizer_file(folder: str | None = None) -> str:
    """The tokenizer of lower-cased words, in ``folder`` or the one ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def remainder(column: str, by: int) -> Column:
    """A stable share of rows: the CRC-32 of an id's digits modulo ``by``."""
    return F.crc32(F.col(column).cast("string")) % by


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings of equal label with a cosine of 0.98 or more, as classes."""
    return embedding_near_duplicates(corpus_table(spark, data_dir, "embeddings"), 0.98)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents whose four-word shingles agree to 85 % or more, as classes."""
    return ngram_jaccard_join(corpus_table(spark, data_dir, "documents"), width=4, percent=85)


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids to compact files and return what the files hold."""
    path = f"{checkpoint_dir(spark).rstrip('/')}/token-ids-{uuid.uuid4().hex}"
    write_token_ids(corpus_table(spark, data_dir, "documents"), path, tokenizer_file(), end_id=2)
    return read_token_ids(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return nearest_neighbours(corpus_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def secrets_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where documents hold secrets, plainly or encoded."""
    found = scan_secrets(corpus_table(spark, data_dir, "documents"))
    plain = F.filter("spans", lambda s: s["base"])

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["base"] & (s["kind"] == kind))).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(number, KINDS), F.sha2(span_text(plain), 256).alias("base_sha256"), span_text(F.col("spans")).alias("spans"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a weighted mix of the sources takes from each document."""
    mix = mix_sources(corpus_table(spark, data_dir, "documents"), weights=(3, 1, 2), share=1.5, max_epochs=2)
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores, learned from four fifths of the labelled documents."""
    docs = corpus_table(spark, data_dir, "documents")
    held_out = remainder("doc_id", 5) == 0
    model = fit_quality(docs, corpus_table(spark, data_dir, "labels"), ~held_out)
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visible text of every web page."""
    return extract_text(corpus_table(spark, data_dir, "pages"), "url").withColumn("n_chars", F.length("text"))


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of documents, learned from three quarters of them."""
    docs = corpus_table(spark, data_dir, "documents")
    held_out = remainder("doc_id", 4) == 2
    return predict_language(docs, fit_language(docs, ~held_out)).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of all documents' token ids and of the text that the ids decode to."""
    coded = bpe_encode(corpus_table(spark, data_dir, "documents"), tokenizer_file())
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which web pages to keep by the rules on their addresses and those of their aliases."""
    rules = spark.createDataFrame(URL_RULES, "decision string, host string, path string")
    return judge_pages(corpus_table(spark, data_dir, "pages"), rules)
