"""From raw documents to token ids for training, in five stages.

Each stage takes the documents that the one before it kept and works on all of them.
All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.bpe import bpe_encode
from paddock.llm.mixing import mix_sources
from paddock.llm.ngram_join import ngram_jaccard_join
from paddock.llm.quality import fit_quality, score_quality
from paddock.llm.queries import QUALITY_THRESHOLD, tokenizer_file
from paddock.llm.secrets import scan_secrets
from paddock.llm.tables import corpus_table, keep


def neutral_names(docs: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """The documents with names that no operator uses for what it adds, and the way back."""
    back = {f"column_{i}": c for i, c in enumerate(docs.columns) if c not in ("doc_id", "text")}
    return docs.withColumnsRenamed({c: name for name, c in back.items()}), back


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = fit_quality(docs, corpus_table(spark, data_dir, "labels"))
    named, back = neutral_names(docs)
    good = score_quality(named, model, *named.columns).where(F.col("score") >= QUALITY_THRESHOLD)
    return good.select(*named.columns).withColumnsRenamed(back).select(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents that share 80 % of their five-word shingles, keep the one with the smallest id."""
    classes = ngram_jaccard_join(docs, width=5, percent=80)
    return docs.join(classes.where("doc_id != component_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets, plain or encoded, in the texts."""
    named, back = neutral_names(docs)
    masked = scan_secrets(named, *back).drop("spans").withColumnRenamed("redacted", "text").withColumnsRenamed(back)
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return masked.select(*docs.columns)


def repeat_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their weights.

    A document without an id is taken once.
    """
    times = mix_sources(docs).select("doc_id", "times").dropDuplicates(["doc_id"])
    turns = F.explode(F.expr("array_repeat(0, coalesce(times, 1))"))
    named, back = neutral_names(docs)
    taken = named.join(times, "doc_id", "left").select(*named.columns, turns.alias("turn"))
    return taken.drop("turn").withColumnsRenamed(back).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of each document, in as many rows as the mix takes it."""
    return bpe_encode(docs, tokenizer_file(), "source").select("doc_id", "source", F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("quality classifier", keep_good_documents),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("secret scans", mask_secrets),
    ("mixing sources to target weights", repeat_by_source),
    ("BPE encoding and decoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the stages to ``documents``; each result is stored before the next stage reads it."""
    docs = corpus_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = keep(stage(spark, docs, data_dir))
    return docs
