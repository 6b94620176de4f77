"""Queries that run each operator with production settings on the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    crc32,
    get,
    lit,
    lower,
    lpad,
    posexplode,
    try_add,
    try_multiply,
    try_subtract,
    zip_with,
)

from ledgerloom.llm.backoff import score_leave_one_out
from ledgerloom.llm.corpus import is_held_out, read_corpus_table, read_training_labels
from ledgerloom.llm.decontamination import flag_contaminated
from ledgerloom.llm.filter_audit import (
    TEXT_FILTERS,
    audit_filter_orders,
    flag_text_filter_failures,
    with_labels,
)
from ledgerloom.llm.licences import fit_licence_model, scan_licences
from ledgerloom.llm.near_duplicates import near_duplicate_classes
from ledgerloom.llm.packing import PackingConfig, pack_pieces
from ledgerloom.llm.quality import fit_quality_rules, apply_quality_rules
from ledgerloom.llm.secret_examples import generate_synthetic_findings
from ledgerloom.llm.secret_scan import fit_secret_model, scan_secrets
from ledgerloom.llm.simhash import simhash_classes
from ledgerloom.llm.token_files import read_token_files, write_token_files
from ledgerloom.llm.tokens import vocabulary_path
from ledgerloom.llm.toxicity import fit_toxicity, score_toxicity
from ledgerloom.llm.url_filter import (
    apply_url_rules,
    create_rule_table,
    build_site_rules,
    build_standard_rules,
)
from ledgerloom.llm.whitening import fit_whitening, identity_error, whiten
from ledgerloom.storage.workspace import materialize, new_folder

PACKING_VOCABULARY = "word_bpe_49k.json"
TOKEN_FILE_VOCABULARY = "byte_bpe_50k.json"

# Crawl-specific allow and block rules, as (verdict, host, path).
SITE_POLICY = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a leave-one-out trigram language model."""
    return score_leave_one_out(read_corpus_table(spark, data_dir, "documents"))


def licence_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licence notices in each document."""
    return scan_licences(
        read_corpus_table(spark, data_dir, "documents"), fit_licence_model()
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage and report where it occurs."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return flag_contaminated(docs, read_corpus_table(spark, data_dir, "benchmark"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and similarity >= 0.75."""
    return near_duplicate_classes(read_corpus_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, with the terms and examples that explain it."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored = score_toxicity(
        docs, fit_toxicity(docs, read_training_labels(spark, data_dir))
    )
    held_out = is_held_out().alias("held_out")
    return scored.select(
        "doc_id", held_out, "score", "predicted", "terms", "neighbours"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate credentials in each document, using the `source` column as the file path."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return scan_secrets(
        docs, fit_secret_model(generate_synthetic_findings()), path_column="source"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by a site policy `rule`, falling back to a URL `pattern`."""
    site_rules = build_site_rules(
        create_rule_table(spark, SITE_POLICY, "verdict", "host", "path")
    )
    pages = read_corpus_table(spark, data_dir, "pages")
    return apply_url_rules(
        pages, site_rules.union(build_standard_rules(spark))
    ).selectExpr(
        "page_id",
        "host",
        "path",
        "if(kind = 'site', rule, null) as rule",
        "verdict",
        "if(kind = 'pattern', rule, null) as pattern",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, keep flag and the learned rule that rejected it, if any."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return apply_quality_rules(
        docs, fit_quality_rules(docs, read_training_labels(spark, data_dir))
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4096-token training sequences and return the position of each chunk."""
    docs = read_corpus_table(spark, data_dir, "documents")
    checksum = crc32("ids").alias("ids_crc32")
    return pack_pieces(docs, PackingConfig(vocabulary_path(PACKING_VOCABULARY))).select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token ids to a scratch directory, read them back and summarize each document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    output_dir = new_folder(spark, "tokens")
    write_token_files(docs, output_dir, vocabulary_path(TOKEN_FILE_VOCABULARY))
    checksum = crc32("ids").alias("ids_crc32")
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", checksum
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whiten each valid embedding on the top eight principal components, with fit diagnostics.

    Values are first quantized to integers with a large offset, `floor(1024 c) + 100000`; values too
    large to quantize are treated as non-finite. `deviation` is the exact squared distance from the
    mean, times `n` squared, or null if that overflows a long.
    """
    quantize_expr = (
        "c -> if(abs(double(c)) < 9e15, floor(1024 * double(c)) + 100000, null)"
    )
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    quantized = materialize(
        embeddings.selectExpr("vec_id", f"transform(embedding, {quantize_expr}) as x")
    )
    model = fit_whitening(quantized, "x")
    whitened = whiten(quantized, model, "x", keep=["vec_id", "x"])

    def to_double_array(values: list[float]) -> Column:
        return lit(values).cast("array<double>")

    n = lit(model.n).cast("long")
    sums = to_double_array(model.sums.tolist()).try_cast("array<long>")
    scaled_diffs = zip_with(
        "x", sums, lambda x, total: try_subtract(try_multiply(n, x), total)
    )
    deviation = aggregate(
        scaled_diffs,
        lit(0).cast("long"),
        lambda acc, d: try_add(acc, try_multiply(d, d)),
    )
    return (
        whitened.select("vec_id", deviation.alias("deviation"), "whitened")
        .select(
            "vec_id", "deviation", posexplode("whitened").alias("place", "whitened")
        )
        .select(
            "vec_id",
            (col("place") + 1).alias("component"),
            n.alias("n"),
            "deviation",
            "whitened",
            get(to_double_array(model.explained.tolist()), "place").alias("explained"),
            lit(identity_error(whiten(quantized, model, "x", keep=[]))).alias(
                "identity_error"
            ),
        )
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per language, what each step removes in all 120 orderings of the five filters."""
    failures = flag_text_filter_failures(
        read_corpus_table(spark, data_dir, "documents")
    )
    labels = read_corpus_table(spark, data_dir, "labels")
    labelled = with_labels(failures, labels, ["quality", "toxic"])
    loss_conditions = {"good_lost": col("quality"), "toxic_lost": col("toxic")}
    return audit_filter_orders(labelled, TEXT_FILTERS, loss_conditions)


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash (three-word shingles) and cluster (Hamming distance <= 3)."""
    clusters = simhash_classes(read_corpus_table(spark, data_dir, "documents"))
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )
