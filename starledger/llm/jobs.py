"""Ready-to-run jobs on text tables, each a function of (spark, root).

``root`` is a folder of Parquet tables: ``documents`` (doc_id, text, ...), ``benchmark`` (item_id,
text), ``labels`` (doc_id, toxic), ``embeddings`` (vec_id, embedding, label), ``pages`` (page_id,
url, html) and ``conversations`` (conv_id, turn, role, text). Tokenizer files are looked up in
the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.llm import (
    alignment,
    decontaminate,
    main_text,
    manifest,
    packing,
    repeated_lines,
    simhash,
    subwords,
    token_counts,
    toxicity,
    url_trust,
    vector_neighbours,
)

#: Which parts of the web the page jobs take in, whatever links say.
URL_RULES = [
    url_trust.Rule("block", "net"),
    url_trust.Rule("allow", "example.net", "/en/"),
    url_trust.Rule("block", "example.com", "/de/"),
    url_trust.Rule("allow", "org", "/fr/"),
]


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """Content of a tokenizer file, read once where the job is started."""
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Words of each document that stand in a benchmark item's window of 13 words.

    ``items_sha256`` digests the matching item ids, sorted as strings and joined by commas.
    """
    found = decontaminate.benchmark_overlap(
        table(spark, root, "documents"), table(spark, root, "benchmark")
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        "contaminated",
        "item_ids",
        "spans",
    )


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    return simhash.near_duplicate_groups(table(spark, root, "documents"))


def line_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of each document and of each of its lines, from one encoding of the whole text."""
    counts = token_counts.token_count_column(F.col("text"), tokenizer_file("byte_bpe_50k.tiktoken"))
    return (
        table(spark, root, "documents")
        .select("doc_id", counts.alias("counts"))
        .select("doc_id", "counts.n_tokens", "counts.line_tokens")
    )


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    encoded = subwords.encoded_column(F.col("text"), tokenizer_file("word_bpe_49k.json"))
    ids = F.array_join(F.col("encoded.ids").cast("array<string>"), " ")
    return (
        table(spark, root, "documents")
        .select("doc_id", encoded.alias("encoded"))
        .select(
            "doc_id",
            F.size("encoded.ids").cast("long").alias("n_tokens"),
            F.sha2(ids.cast("binary"), 256).alias("ids_sha256"),
            F.sha2(F.col("encoded.decoded").cast("binary"), 256).alias("decoded_sha256"),
        )
    )


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of each document, by a model learned from four fifths of the labels.

    ``held_out`` marks the fifth (by a checksum of the id) whose labels the model never saw.
    """
    docs = table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = table(spark, root, "labels").where(~held_out)
    score = toxicity.toxicity_score(toxicity.learn_toxicity(docs, labels), docs["text"])
    return docs.select("doc_id", held_out.alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )


def documents_without_repeated_runs(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the lines that repeat runs of 50 words or more of earlier ones."""
    return repeated_lines.without_repeated_runs(table(spark, root, "documents")).select(
        "doc_id", "text", "n_removed"
    )


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Number of near duplicates of each vector, and their group."""
    return vector_neighbours.linked_vectors(table(spark, root, "embeddings"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of each page and its length, by a field trained on 600 sample pages."""
    field = main_text.train(main_text.sample_pages(600))
    return (
        table(spark, root, "pages")
        .select("page_id", "url", main_text.main_text_column(F.col("html"), field).alias("text"))
        .withColumn("n_chars", F.length("text").cast("long"))
    )


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's url is allowed, by rule or by what links say about its host."""
    return url_trust.judge_pages(table(spark, root, "pages"), URL_RULES)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where the tokens of each document lie in sequences of 1024, with a checksum of each piece."""
    pieces = packing.pack_documents(table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return pieces.select(
        "doc_id",
        "start",
        (F.octet_length("tokens") / 4).cast("long").alias("length"),
        F.crc32("tokens").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def verified_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Manifest of the documents, and whether a copy of the table passes it.

    In the copy, the text of every fifth document (by a checksum of its id) is in lower case, which
    the digests must bring to light wherever that changes the text.
    """
    docs = table(spark, root, "documents")
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    values = [docs[c] for c in ("doc_id", "source", "lang", "n_chars")]
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    leaves = docs.select(
        "doc_id",
        "source",
        manifest.row_digest(*values, docs["text"]).alias("leaf"),
        F.when(changed, manifest.row_digest(*values, lowered)).alias("copied_leaf"),
    )
    proven = manifest.prove(leaves, part="source", order="doc_id", leaf="leaf", keep=("copied_leaf",))
    folded = manifest.folded(F.coalesce("copied_leaf", "leaf"), F.col("proof"))
    return proven.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        manifest.proof_digest(F.col("proof")).alias("proof_sha256"),
        folded.alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def aligned_tokenizers(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers lie to each other in each document, with a digest."""
    aligned = alignment.align_tokenizers(
        table(spark, root, "documents"),
        tokenizer_file("byte_bpe_50k.json"),
        Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes(),
    )
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    return aligned.withColumn("groups_sha256", digest).drop("groups")
