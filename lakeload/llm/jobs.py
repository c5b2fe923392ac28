"""Ready-made corpus jobs over a folder of Parquet tables: each takes
``(spark, data_dir)``, applies one operator to a whole table and returns one
row per document, conversation or vector."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.llm import chat, decontaminate, periodic, pieces, ppm, privacy, resample, sharding, simhash, token_counts, token_files, toxicity, vectors
from lakeload.llm.components import staged
from lakeload.session import new_run_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def tokenize_to_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and describe each one as read back."""
    directory = new_run_dir(spark, "token-files")
    token_files.write_token_files(_table(spark, data_dir, "documents"), directory, _tokenizer("word_bpe_49k.json"), end_id=2)
    return token_files.id_checksums(token_files.read_token_files(spark, directory)).withColumnRenamed("key", "doc_id")


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups: 4-word shingles, at most 4 differing bits."""
    found = simhash.near_duplicates(_table(spark, data_dir, "documents"), shingle=4, radius=4)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards of equal row counts, copies together."""
    found = sharding.shard_documents(_table(spark, data_dir, "documents"), shards=40)
    return found.select(F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which."""
    found = decontaminate.contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), window=10)
    n_hit = F.aggregate("hits", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", F.col("n_words").cast("bigint").alias("n_words"), n_hit.alias("n_hit"),
                        F.size("items").cast("bigint").alias("n_items"), F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
                        (n_hit > 0).alias("contaminated"))


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents as SentencePiece ids and decode the ids again."""
    found = pieces.spelled(_table(spark, data_dir, "documents").select("doc_id", "text"), _tokenizer("piece_bpe_32k.model"))
    return found.select("doc_id", F.size("ids").cast("bigint").alias("n_pieces"), "ids", "text")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents by a model of nine tenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    found = ppm.score_documents(_table(spark, data_dir, "documents"), training=~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def toxicity_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents by a model that never sees a quarter of the labels."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = toxicity.toxicity_scores(docs, _table(spark, data_dir, "labels").where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.3).cast("int").alias("predicted"))


def describe_packed(messages: DataFrame) -> DataFrame:
    """Digests of conversations after packing and reading them back."""
    ranks = _tokenizer("byte_bpe_50k.tiktoken")
    packed = staged(chat.pack_conversations(messages, ranks), "packed", row_group=4 << 20)
    found = chat.unpack_conversations(packed, ranks)
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join("learned", "")
    return found.select(F.col("key").alias("conv_id"), F.size("turns").cast("bigint").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
                        F.length(learned).cast("bigint").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
                        F.length("formatted").cast("bigint").alias("formatted_chars"))


def vector_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link all embeddings of one label with a cosine of 0.93 or more."""
    found = vectors.near_duplicate_vectors(_table(spark, data_dir, "embeddings"), least=0.93)
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def edited_token_counts(docs: DataFrame) -> DataFrame:
    """Token counts of documents before and after their ``edits``."""
    found = token_counts.count_tokens(docs, _tokenizer("byte_bpe_50k.tiktoken"))
    return found.select("doc_id", "tokens_before", "tokens_after", "encoded_chars", F.length("edited_text").cast("bigint").alias("edited_chars"))


def describe_runs(docs: DataFrame) -> DataFrame:
    """The periodic runs of each text, the one with most repeats, and digests of
    all runs and of the text without what they only repeat."""
    found = periodic.periodic_runs(docs.select("doc_id", "text"), least=24, repeats=3)
    most = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"] / r["period"]).alias("fewer"), r["start"].alias("start"),
                                                              r["period"].alias("period"), r["length"].alias("length"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    best = found.select("doc_id", "runs", "collapsed", most.alias("most"))
    return best.select("doc_id", F.size("runs").cast("bigint").alias("n_runs"), "most.start", "most.length", "most.period",
                       F.floor(1000 * F.col("most.length") / F.col("most.period")).alias("exponent_milli"),
                       F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a quarter of the documents, preferring those like the benchmark."""
    found = resample.resample(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), percent=25, least_words=20)
    return found.select(F.col("id").alias("doc_id"), "n_features", "weight", "score", "rank")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """All private parts of the documents: personal data and words that reveal it."""
    found = privacy.private_spans(_table(spark, data_dir, "documents").select("doc_id", "text"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    number = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")
    counts = [number(kind).alias(f"n_{kind}") for kind in privacy.KINDS]
    data = F.filter("spans", lambda s: s["kind"].isin(*privacy.KINDS))
    return found.select("doc_id", *counts, F.sha2(listed(data), 256).alias("base_sha256"), listed("spans").alias("spans"))
