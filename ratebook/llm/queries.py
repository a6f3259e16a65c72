"""Corpus jobs over whole tables: each applies one operator and returns a small, exact digest of its result.

Every job takes ``(spark, tables_dir)`` and reads ``{tables_dir}/{name}.parquet``.
Vocabulary files are looked up in the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook.llm import alignment, benchmarks, chunks, divergence, licenses, nearest, neighbours, personal_data, pieces, repeats, simhash, token_counts, urls

TOKEN_LIMIT = 512
#: Documents that score so much or more are taken to be toxic.
TOXIC_FROM = 0.3
URL_RULES = (
    urls.Rule("net", "/", False),
    urls.Rule("example.net", "/en/", True),
    urls.Rule("example.com", "/de/", False),
    urls.Rule("org", "/fr/", True),
)
BASE_PHRASES = ("cc by", "general public license", "all rights reserved")


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def piece_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SentencePiece identifiers of every document and the text they decode to, as digests."""
    model = _vocabulary("piece_bpe_32k.model")
    done = pieces.decode(pieces.encode(_documents(spark, tables_dir), model), model)
    return done.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the 200-byte strings that stand anywhere else too."""
    left = repeats.remove_repeats(_documents(spark, tables_dir), length=200)
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    return left.select("doc_id", n_bytes, "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def token_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, and which documents exceed the context limit."""
    counted = token_counts.count_tokens(_documents(spark, tables_dir), _vocabulary("byte_bpe_50k.json"))
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return counted.select("doc_id", n_bytes.alias("n_bytes"), "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints reach each other over steps of at most four bits."""
    grouped = simhash.group_near_duplicates(_documents(spark, tables_dir), shingle=4, distance=4)
    fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return grouped.select("doc_id", fingerprint, F.col("component").alias("component_id"))


def edited_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document its fingerprint still shows after the second half is replaced by the next document."""
    # Fingerprints are far shorter than texts, so the next document's is fetched along with its text.
    documents = _documents(spark, tables_dir).withColumn("text", F.coalesce("text", F.lit("")))
    documents = documents.withColumn("fingerprint", chunks.fingerprint(F.col("text")))
    dealt, window, kept = neighbours.in_falling_order(documents, "doc_id", tie="text")
    following = {f"next_{c}": F.lead(c).over(window) for c in ("text", "fingerprint")}
    n, half = F.length("text"), F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - half), F.substring("next_text", F.lit(1), half))
    done = dealt.withColumns(following).where(kept).select(
        "doc_id",
        n.cast("long").alias("n_chars"),
        F.sha2(edited, 256).alias("edited_sha256"),
        "fingerprint",
        chunks.fingerprint(edited).alias("edited_fingerprint"),
        "next_fingerprint",
    )
    return done.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        "fingerprint",
        "edited_fingerprint",
        chunks.contained(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        chunks.contained(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which crawled addresses to keep."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url")
    return urls.judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict", "lean")


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices of every document: places of the three base phrases, and all labels found."""
    scanned = licenses.find_notices(_documents(spark, tables_dir))
    is_base = lambda n: (n["errors"] == 0) & n["phrase"].isin(*BASE_PHRASES)
    base = F.filter("notices", is_base)
    labels = lambda notices: F.array_join(F.array_sort(F.array_distinct(F.transform(notices, lambda n: n["label"]))), ",")
    lengths = F.transform("notices", lambda n: 1 - n["errors"] / F.length(n["phrase"]))
    return scanned.select(
        "doc_id",
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(F.transform(base, lambda n: n["first_word"])).alias("first_word"),
        F.array_max(F.transform(base, lambda n: n["first_word"])).alias("last_word"),
        labels(base).alias("base_labels"),
        labels(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max(lengths), F.lit(0.0)).alias("score"),
    )


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds personal data, and how much of each fixed form."""
    found = personal_data.find_personal_data(_documents(spark, tables_dir))
    base = F.filter("spans", lambda s: s["fixed_form"])
    count = lambda kind: F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )
    return found.select(
        "doc_id", *map(count, ("email", "ip", "card", "phone")), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans")
    )


def held_out(key: str = "doc_id") -> Column:
    """Every fourth row by checksum of its key. Models never learn from these, so their scores can be trusted."""
    return F.crc32(F.col(key).cast("string")) % 4 == 2


def benchmark_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that repeat a benchmark item, with the place and likeness of each copy."""
    return benchmarks.find_items(_documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


#: Terms listed for each source of a language.
TELLING_TERMS = 200


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each source's words differ from each other source's, and the terms it uses more than its language does."""
    audit = divergence.audit_sources(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    parts = {"pair": divergence.ranked(audit.pairs), "term": divergence.ranked(audit.terms, TELLING_TERMS)}
    done = [rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank") for part, rows in parts.items()]
    return done[0].unionByName(done[1])


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty nearest embeddings of every twentieth one."""
    found = nearest.nearest_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), "vec_id % 20 = 0")
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def tokenizer_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers match in every document, and how usual its links are in the corpus."""
    aligned = alignment.align(_documents(spark, tables_dir), _vocabulary("byte_bpe_50k.json"), _vocabulary("piece_bpe_32k.model"))
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    counted = alignment.weigh_links(aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", digest, "links", "times", "batch"))
    return counted.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
