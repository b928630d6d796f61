"""Corpus jobs over a folder of tables: each takes ``(spark, folder)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.fingerprints import edited_fingerprints, resemblance, sketch_text
from cohortlens.llm.importance import resample_towards
from cohortlens.llm.language import bit_limits, fits_language, identify_language, reference_texts
from cohortlens.llm.manifest import merkle_manifest
from cohortlens.llm.mixing import mix_sources
from cohortlens.llm.near_dedup import keep_one_per_group, near_duplicate_groups
from cohortlens.llm.neighbours import nearest_neighbours
from cohortlens.llm.packing import pack
from cohortlens.llm.personal_data import find_personal_data, spans_text
from cohortlens.llm.quality_classifier import add_form, learn_quality, score_quality
from cohortlens.llm.sharding import shard_rows, write_shards
from cohortlens.llm.toxicity import labelled_sample, score_toxicity
from cohortlens.llm.url_filter import judge_urls, url_host, url_path
from cohortlens.session import materialize, scratch_path


def tokenizer_path(folder: str | None = None) -> str:
    """The word tokenizer's file in ``folder``, by default ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(parts: int, part: int) -> Column:
    """Whether a document is kept out of all learning, by a checksum of its id;
    a document without an id is."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part, F.lit(True))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and its group of near copies (three-word
    shingles, at most 3 of 64 bits apart)."""
    groups = near_duplicate_groups(_table(spark, folder, "documents"), shingle_words=3, max_bits=3)
    return groups.select(F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"),
                         F.col("component").alias("component_id"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint, and how like it those of an edited copy
    and of the next document are."""
    rows = edited_fingerprints(_table(spark, folder, "documents"))
    return rows.select(F.col("id").alias("doc_id"), "n_chars", F.sha2(F.encode("edited", "UTF-8"), 256).alias("edited_sha256"),
                       sketch_text(F.col("sketch")).alias("fingerprint"),
                       sketch_text(F.col("edited_sketch")).alias("edited_fingerprint"),
                       resemblance(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
                       resemblance(F.col("sketch"), F.col("next_sketch")).alias("near_next"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, one row per piece."""
    pieces = pack(_table(spark, folder, "documents"), tokenizer_path(), sequence_tokens=2048, end_id=1)
    return pieces.select(F.col("id").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learned from the labels of three quarters of them."""
    docs = _table(spark, folder, "documents")
    references = reference_texts(docs.filter(~held_out(4, 2)))
    return identify_language(docs.select("doc_id", "text"), references).select(
        "doc_id", held_out(4, 2).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, learned from the labels of three quarters of them."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    labels = _table(spark, folder, "labels").filter(~held_out(4, 2))
    return score_toxicity(docs, labelled_sample(docs, labels, "toxic")).select(
        "doc_id", held_out(4, 2).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.3).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality, learned from good examples among four fifths of
    the labels and from unlabelled text."""
    docs = materialize(add_form(_table(spark, folder, "documents").select("doc_id", "text")).drop("text"), "text-forms")
    weights = learn_quality(docs, _table(spark, folder, "labels").filter(~held_out(5, 0)))
    return score_quality(docs, weights).select(
        "doc_id", held_out(5, 0).alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.3).cast("int").alias("predicted"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors nearest by cosine to each fiftieth one."""
    found = nearest_neighbours(_table(spark, folder, "embeddings"), every=50, k=5)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


#: Verdicts on places of the web.
URL_RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"),
             ("block", "net/fr/"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to allow or block every page's url.

    A page's path ends in the number of the document taken from it, so that
    document's quality label is the page's outcome.
    """
    pages = _table(spark, folder, "pages").select("page_id", "url")
    labels = _table(spark, folder, "labels").select("doc_id", "quality")
    number = F.regexp_extract(url_path(F.col("url")), r"/(\d{1,18})(?:\.\w+)?/?$", 1)
    outcomes = (pages.select(url_host(F.col("url")).alias("host"), number.try_cast("bigint").alias("doc_id"))
                .join(labels, "doc_id").select("host", F.col("quality").alias("good")))
    return judge_urls(pages, outcomes, URL_RULES).select("page_id", "host", "path", "rule", "verdict", "reputation")


#: Sources that count as the curated domain; all others are the open web.
CURATED_SOURCES = ("src1", "src2", "src3", "src4")
#: Weights of domains, and of languages within them.
MIX_WEIGHTS = {("curated",): 0.3, ("web",): 0.7, **{
    (domain, lang): weight for domain in ("curated", "web")
    for lang, weight in (("en", 0.5), ("de", 0.2), ("fr", 0.2), ("es", 0.1))}}


def mix_documents(docs: DataFrame, budget_share: float, max_epochs: int, epoch_col: str = "epoch") -> DataFrame:
    """``docs`` mixed by domain, language and source, with the epoch of each use."""
    domain = F.when(F.col("source").isin(*CURATED_SOURCES), "curated").otherwise("web")
    return mix_sources(docs, [domain, F.col("lang"), F.col("source")], MIX_WEIGHTS,
                       budget_share, max_epochs=max_epochs, epoch_col=epoch_col)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a mix of as many tokens as the corpus has, each used in
    up to four epochs."""
    return mix_documents(_table(spark, folder, "documents"), budget_share=1.0, max_epochs=4).select(
        "doc_id", "lang", "source", "epoch")


def document_shards(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the documents to ``output`` as shards of at most 16 MB of text, and
    return the shard in which each is found."""
    docs = _table(spark, folder, "documents").withColumn("n_bytes", F.octet_length("text"))
    written = write_shards(shard_rows(docs, "doc_id", "n_bytes", limit=16 << 20), output or scratch_path(spark, "document-shards"))
    return written.select("doc_id", "n_bytes", "shard")


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in the Merkle tree of the table, and whether a copy
    of the table, in which a third of the texts lost their capitals, still has it."""
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    rows = merkle_manifest(_table(spark, folder, "documents"), ["doc_id", "source", "lang", "n_chars", "text"],
                           received={"text": F.when(changed, lower).otherwise(F.col("text"))})
    siblings = F.array_join(F.transform(F.arrays_zip("before", "after"), lambda level: F.concat(level["before"], level["after"])), "")
    return rows.select(F.col("id").alias("doc_id"), "leaf", "subroot", "root", F.sha2(siblings.cast("binary"), 256).alias("proof_sha256"),
                       "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def benchmark_resample(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's weight towards the benchmark's words, and a tenth of the
    documents of twenty or more words drawn by it."""
    rows = resample_towards(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), percent=10, max_words=1,
                            buckets=10_000, least_words=20, seed="2024")
    return rows.select(F.col("id").alias("doc_id"), "n_features", "weight", "score", "rank")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document has personal data, and how much of the most common kinds."""
    common = ("email", "ip", "card", "phone")
    rows = find_personal_data(_table(spark, folder, "documents").select("doc_id", "text"))
    base = spans_text(f"filter(personal_data, s -> s.kind in {common})")
    return rows.selectExpr("doc_id", *[f"bigint(size(filter(personal_data, s -> s.kind = '{kind}'))) as n_{kind}" for kind in common],
                           f"sha2(binary({base}), 256) as base_sha256", f"{spans_text('personal_data')} as spans")


def _with_whole_row(docs: DataFrame) -> DataFrame:
    """The text of each row beside the row itself, so that what operators add
    can't replace a column of the same name."""
    return docs.select("text", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))


def keep_known_languages(docs: DataFrame) -> DataFrame:
    """``docs`` without texts that have no letters or fit no language; the columns stay."""
    references = reference_texts(docs.filter(~held_out(4, 2)))
    limits = bit_limits(docs.filter(held_out(4, 2)), references)
    return identify_language(_with_whole_row(docs), references).filter(fits_language(limits)).select("row.*")


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without toxic texts; the columns stay."""
    sample = labelled_sample(docs.select("doc_id", "text"), labels.filter(~held_out(4, 2)), "toxic")
    return score_toxicity(_with_whole_row(docs), sample).filter(F.col("toxicity") < 0.3).select("row.*")
