"""Turn a table of documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``: the session, what the stage before
kept, and the folder of all tables.  All but the last return rows with the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.llm import language, ngram_join, packing, repeats, toxicity
from deskpulse.llm.samples import held_out
from deskpulse.session import new_run_dir
from deskpulse.sources.tables import read_table

# Least share of the likelihood that a document's language must have.
SURE_LANGUAGE = 0.5


def _packed(docs: DataFrame) -> DataFrame:
    """The text and all other columns as one value, which a text operator hands on without a join."""
    return docs.select(F.struct(*(c for c in docs.columns if c != "text")).alias("rest"), "text")


def _unpacked(rows: DataFrame, columns: list[str]) -> DataFrame:
    return rows.select(*("text" if c == "text" else F.col("rest").getField(c).alias(c) for c in columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxic passage, as learned from the labelled ones."""
    labels = read_table(spark, sf_dir, "labels").filter(~held_out())
    model = toxicity.train(docs.filter(~held_out()), labels)
    scored = toxicity.score_texts(_packed(docs), model, key="rest")
    return _unpacked(scored.filter(F.col("score") < toxicity.TOXIC_FROM), docs.columns)


def drop_unknown_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters or in no clear language."""
    model = language.train(docs.filter(~held_out()))
    identified = language.identify(_packed(docs), model, key="rest")
    return _unpacked(identified.filter(F.col("score") >= SURE_LANGUAGE), docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group with similar word n-grams.

    Words of five and a similarity of 80 percent count; documents without an id
    stay.
    """
    groups = ngram_join.similar_documents(docs, percent=80, words=5)
    others = groups.filter("component_id != doc_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that stand earlier in the corpus; a document without any keeps its text as it is."""
    cut = repeats.without_repeats(docs)
    text = F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("doc.text"))
    changed = {"text": text, "n_chars": F.char_length(text).cast("bigint")}
    return cut.select(*(changed.get(c, F.col("doc").getField(c)).alias(c) for c in docs.columns))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the token ids of all documents into sequences of one length."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("language identification", drop_unknown_language),
    ("n-gram similarity join", keep_one_of_similar),
    ("repeated passages", drop_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each one's rows written to the shared folder and read again."""
    docs = read_table(spark, sf_dir, "documents")
    folder = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
