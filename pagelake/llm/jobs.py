"""Jobs that run each operator on the full tables in a data directory and return a flat report."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagelake.llm.chat import PartVisitor, content_part, format_conversations
from pagelake.llm.conversation_repair import EditCosts, repair_conversations
from pagelake.llm.decontamination import PhraseSearch, find_contamination
from pagelake.llm.documents import read_corpus_table
from pagelake.llm.license_rules import RULES
from pagelake.llm.licenses import scan_licenses
from pagelake.llm.line_dedup import Chunking, remove_repeated_chunks
from pagelake.llm.merkle import Manifest, TreeShape
from pagelake.llm.minhash import Similarity
from pagelake.llm.mixing import Mixture, mix_sources
from pagelake.llm.near_duplicates import near_duplicate_groups
from pagelake.llm.quality import QualityRules, clean_lines
from pagelake.llm.secret_scan import (
    EXAMPLE,
    GENERIC_PATTERNS,
    LIVE,
    SecretRules,
    find_secrets,
)
from pagelake.llm.sharding import Sharding, assign_shards, write_shards
from pagelake.llm.token_counts import WordPieceCounter, count_tokens
from pagelake.llm.toxicity import ToxicityModel, Training, score_toxicity

# Names of the most common license families. These are reported even within a more specific match.
BASE_PHRASES = ("gnu general public license", "apache license", "cc by", "mit license")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses that each document mentions or quotes.

    ``n_base`` counts matches of the four base phrases, and ``first_word`` and ``last_word`` are
    their minimum and maximum start positions. ``labels`` is the union of the base phrase labels
    and the labels detected by the other rules.
    """
    base_rule_ids = [
        rule_id for rule_id, rule in enumerate(RULES) if rule.pattern in BASE_PHRASES
    ]
    base_matches = F.filter(
        "detections", lambda detection: detection["rule"].isin(base_rule_ids)
    )
    return scan_licenses(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        _count(base_matches).alias("n_base"),
        F.array_min(base_matches["first_word"]).alias("first_word"),
        F.array_max(base_matches["first_word"]).alias("last_word"),
        _format_labels(base_matches["label"]).alias("base_labels"),
        _format_labels(F.concat(base_matches["label"], "licenses")).alias("labels"),
        "score",
        _format_labels(F.col("licenses")).alias("resolved_labels"),
    )


def line_dedup(
    spark: SparkSession, data_dir: str, chunking: Chunking = Chunking()
) -> DataFrame:
    """Deduplicate chunks of lines, removing those that appear in an earlier document."""
    deduplicated_df = remove_repeated_chunks(
        read_corpus_table(spark, data_dir), chunking
    )
    return deduplicated_df.select(
        "doc_id",
        "text",
        _count(F.col("removed_spans")).alias("n_removed_chunks"),
        "removed_chars",
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, training: Training = Training(), folds: int = 5
) -> DataFrame:
    """Score every document for toxicity, holding out one fold of the labels for evaluation."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % folds == 0
    documents = read_corpus_table(spark, data_dir)
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    return score_toxicity(
        documents, ToxicityModel.fit(documents, train_labels, training)
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        _count(F.col("passages")).alias("n_passages"),
        _format_spans(F.col("passages"), "start", "end").alias("passages"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Count the tokens in each document using greedy WordPiece tokenization."""
    counts_df = count_tokens(
        read_corpus_table(spark, data_dir), WordPieceCounter.load(vocabulary)
    )
    return counts_df.select("doc_id", "n_words", "n_tokens", "n_unknown")


def benchmark_contamination(
    spark: SparkSession, data_dir: str, search: PhraseSearch = PhraseSearch()
) -> DataFrame:
    """Report each document's overlap with the benchmark and a digest of the matched item ids."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(
        read_corpus_table(spark, data_dir), benchmark, search
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        _count(F.col("item_ids")).alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        _format_spans(F.col("spans"), "start", "end").alias("removal_spans"),
    )


def formatted_chats(
    spark: SparkSession,
    data_dir: str,
    vocabulary: str | None = None,
    visitor: PartVisitor = PartVisitor(),
) -> DataFrame:
    """Format every conversation as training text with a loss mask."""
    turns = read_corpus_table(spark, data_dir, "conversations")
    return format_conversations(
        with_text_parts(turns), WordPieceCounter.load(vocabulary), visitor
    )


def with_text_parts(turns: DataFrame) -> DataFrame:
    """Wrap each turn's plain ``text`` in the ``parts`` array that the chat formatter expects."""
    return turns.withColumn("parts", F.array(content_part("text", text=F.col("text"))))


def secret_scan(
    spark: SparkSession, data_dir: str, rules: SecretRules = SecretRules()
) -> DataFrame:
    """Report credential locations, treating each document as a repository owned by its source.

    All generic pattern matches are counted, and ``base_sha256`` is a digest of their spans.
    ``spans`` also includes live matches of other kinds. ``live_spans`` lists only live matches.
    """
    generic_kinds = [pattern.name for pattern in GENERIC_PATTERNS]
    generic_matches = F.filter(
        "secrets", lambda secret: secret["kind"].isin(generic_kinds)
    )
    reported_matches = F.filter(
        "secrets", lambda s: s["kind"].isin(generic_kinds) | (s["verdict"] == LIVE)
    )

    def filter_secrets(field: str, value: str) -> Column:
        return F.filter("secrets", lambda secret: secret[field] == value)

    return find_secrets(
        read_corpus_table(spark, data_dir), "doc_id", "source", rules
    ).select(
        "doc_id",
        *(
            _count(filter_secrets("kind", name)).alias(f"n_{name}")
            for name in generic_kinds
        ),
        F.sha2(_format_spans(generic_matches, "kind", "start", "end"), 256).alias(
            "base_sha256"
        ),
        _format_spans(reported_matches, "kind", "start", "end").alias("spans"),
        _format_spans(filter_secrets("verdict", LIVE), "kind", "start", "end").alias(
            "live_spans"
        ),
        _count(filter_secrets("verdict", EXAMPLE)).alias("n_examples"),
    )


def quality_rules(
    spark: SparkSession, data_dir: str, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Report quality metrics, non-prose line counts and a keep/drop flag for each document."""
    return clean_lines(read_corpus_table(spark, data_dir), rules).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "removed_chars"),
        *("n_navigation_lines", "n_boilerplate_lines", "n_punctuation_lines"),
    )


def near_duplicates(
    spark: SparkSession,
    data_dir: str,
    similarity: Similarity = Similarity(shingle_words=3, min_percent=85),
) -> DataFrame:
    """Label each document with the minimum id in its connected component of near-duplicates."""
    return near_duplicate_groups(read_corpus_table(spark, data_dir), similarity)


def source_mix(
    spark: SparkSession, data_dir: str, mixture: Mixture = Mixture()
) -> DataFrame:
    """Resample documents to match the target source weights, in random order."""
    return mix_sources(read_corpus_table(spark, data_dir), mixture)


def merkle_manifest(
    spark: SparkSession,
    data_dir: str,
    shape: TreeShape = TreeShape(),
    copy_dir: str | None = None,
) -> DataFrame:
    """Return each document's Merkle inclusion proof, or audit the copy in ``copy_dir`` if set."""
    manifest = Manifest.build(read_corpus_table(spark, data_dir), shape=shape)
    return (
        manifest.audit(read_corpus_table(spark, copy_dir))
        if copy_dir
        else manifest.proofs()
    )


def repaired_chats(
    spark: SparkSession, data_dir: str, costs: EditCosts = EditCosts()
) -> DataFrame:
    """Repair each conversation with the minimum-cost edits that make its roles alternate."""
    return repair_conversations(
        read_corpus_table(spark, data_dir, "conversations"), costs
    )


def shuffled_shards(
    spark: SparkSession,
    data_dir: str,
    sharding: Sharding = Sharding(),
    out_dir: str | None = None,
) -> DataFrame:
    """Report each document's shuffled shard assignment, and write the shards if ``out_dir`` is set.

    ``size`` is the text length in bytes plus one separator, with null text treated as empty.
    ``law`` is always ``rows``, meaning that shards are balanced by row count. Changing the number
    of shards reassigns most documents, so ``grown_shard`` cannot be guaranteed and is always null.
    """
    documents = read_corpus_table(spark, data_dir)
    if out_dir:
        sharded_df = write_shards(documents, out_dir, sharding)
    else:
        sharded_df = assign_shards(documents, sharding)
    text = F.coalesce("text", F.lit(""))
    return sharded_df.select(
        "doc_id",
        (F.octet_length(text).cast("bigint") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        *("shard", "slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "row_number",
    )


JOBS = {
    job.__name__: job
    for job in (
        quality_rules,
        line_dedup,
        near_duplicates,
        benchmark_contamination,
        source_mix,
        license_scan,
        secret_scan,
        toxicity_scores,
        token_counts,
        formatted_chats,
        repaired_chats,
        merkle_manifest,
        shuffled_shards,
    )
}


def _count(values: Column) -> Column:
    return F.size(values).cast("bigint")


def _format_labels(labels: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(labels)), ",")


def _format_spans(spans: Column, *fields: str) -> Column:
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", *(span[name] for name in fields))
        ),
        ",",
    )
