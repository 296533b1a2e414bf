"""From raw documents to token files: quality, near duplicates, contamination, mixing, encoding.

A stage takes `(spark, docs, sf_dir)`, where `sf_dir` holds the `labels` and `benchmark` tables. All
but the last return rows of `docs` with their columns unchanged, whatever those are called. An empty
table stays empty.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botwatch.llm.decontamination import find_contamination
from botwatch.llm.jaccard_join import jaccard_components
from botwatch.llm.plans import MIN_QUALITY, export_tokens, standard_mix, training_labels
from botwatch.llm.quality import fit_quality_classifier
from botwatch.sources.tables import read_table
from botwatch.storage.folders import materialize, scratch_tables


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows that score at least 0.7 on their text alone. Null text is treated as empty."""
    classifier = fit_quality_classifier(docs, training_labels(spark, sf_dir, "quality"))
    return docs.filter(classifier.score("text") >= MIN_QUALITY)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest ID.

    Texts with no words are kept. Rows with a null ID are dropped.
    """
    components = jaccard_components(docs)
    canonical_ids = components.filter(F.col("doc_id") == F.col("component_id")).select(
        "doc_id"
    )
    return _join_on_doc_id(docs, canonical_ids, "left_semi").dropDuplicates(["doc_id"])


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows with under 5% of their words in benchmark n-grams, or with a null ID or text."""
    report = find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return _join_on_doc_id(
        docs, report.filter("contaminated").select("doc_id"), "left_anti"
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat each row by its ID's copy count in the mix (0 to 3). Drop texts with no words."""
    copy_counts = (
        standard_mix(docs)
        .documents.select("doc_id", "copies")
        .filter(F.col("copies") > 0)
    )
    packed = docs.select("doc_id", F.struct("*").alias("row"))
    sampled = packed.join(copy_counts.hint("shuffle_hash"), "doc_id")
    return sampled.select(F.inline(F.array_repeat("row", F.col("copies").cast("int"))))


def write_token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row with an ID, including duplicates, and return a manifest of the files."""
    return export_tokens(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_to_weights),
    ("token_files", write_token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on the documents table, materializing each stage's output."""
    *filter_stages, (_, export_stage) = STAGES
    with scratch_tables(spark, "corpus") as write_scratch:
        docs = read_table(spark, sf_dir, "documents")
        for _, stage in filter_stages:
            docs = write_scratch(stage(spark, docs, sf_dir))
        return materialize(export_stage(spark, docs, sf_dir), "corpus")


def _join_on_doc_id(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    return docs.join(ids.hint("shuffle_hash"), docs["doc_id"] == ids["doc_id"], how)
