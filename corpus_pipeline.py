"""Five-stage pipeline that turns raw documents into a shuffled training mix.

Each stage takes a SparkSession, the previous stage's output, and the data directory. All stages
except the last preserve the input columns, regardless of their names, and keep ``n_chars`` in sync
with the text. Every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession

from pagelake.llm.decontamination import drop_contaminated
from pagelake.llm.documents import read_corpus_table
from pagelake.llm.line_dedup import drop_repeated_chunks
from pagelake.llm.mixing import mix_sources
from pagelake.llm.near_duplicates import drop_near_duplicates
from pagelake.llm.quality import drop_low_quality
from pagelake.workspace import IterationCheckpointer, freeing_shuffles


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove non-prose lines and drop low-quality documents, including null and empty ones.

    Rows are evaluated independently and without truncation, so duplicates and null ids are safe.
    """
    return drop_low_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate blocks of lines, keeping each in the document with the smallest id.

    Documents that lose all their blocks are dropped. Null and empty texts pass through, and long
    texts are chunked without truncation. Duplicate rows count as one document, null ids sort last,
    and ties on id are broken by a hash of the text.
    """
    return drop_repeated_chunks(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (80% five-word shingle similarity).

    Documents trimmed by earlier stages are also compared by their original text in ``documents``,
    because line dedup reduces a near-duplicate to only the lines that differ. Texts without words
    pass through unclustered, and long texts are compared without truncation. Duplicate rows are
    reduced to one; null ids sort last.
    """
    return drop_near_duplicates(docs, uncut=read_corpus_table(spark, sf_dir))


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word-level 10-gram with any ``benchmark`` item.

    Null and empty texts pass through. Every row, including duplicates, is checked independently
    and without truncation.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Weight each source by the square root of its size, resample to match, and shuffle.

    A null source is treated as its own source. Null, empty and very long texts are sampled like any
    other, unless their source has no text at all. Duplicate rows get the same number of copies,
    which are adjacent in the output. Added columns overwrite existing columns of the same name.
    """
    return mix_sources(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("mixing", mixing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each result and releasing the previous one."""
    docs = read_corpus_table(spark, sf_dir)
    checkpointer = IterationCheckpointer()
    with freeing_shuffles(spark):
        for _, stage in STAGES:
            docs = checkpointer.store(stage(spark, docs, sf_dir))
    return docs
