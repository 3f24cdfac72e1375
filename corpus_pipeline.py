"""Pipeline that turns a raw corpus into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory.
All stages except the last filter rows and preserve the schema. Every stage operates on whole
documents and returns an empty DataFrame for empty input.

Running `spark-submit corpus_pipeline.py TABLES OUTPUT` publishes the `sequences` table and writes
per-stage row counts to `rows.json`. An interrupted job resumes from the last completed stage when
it is rerun.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kerbside.llm.decontamination import drop_contaminated
from kerbside.llm.language import LanguageLearner
from kerbside.llm.near_duplicates import drop_near_duplicates
from kerbside.llm.packing import assemble_sequences, tokenize_and_chunk, pack_pieces
from kerbside.llm.quality import QualityLearner
from kerbside.llm.samples import held_out
from kerbside.llm.tables import fingerprint, read_documents, read_table, materialize
from kerbside.llm.tokens import Vocabulary
from kerbside.runtime import build_session
from kerbside.sources import files
from kerbside.sources.versions import Versions

MIN_LANGUAGE_SCORE = 0.4
SEQUENCE_TOKENS = 1024
TOKENIZER, END_ID = "byte_bpe_50k.json", 2


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on their `labels`.

    Null text is scored as an empty string, and duplicate rows are kept or dropped together. If no
    document has a label, all rows are kept.
    """
    model = QualityLearner().fit(
        docs, read_table(spark, sf_dir, "labels").filter(~held_out())
    )
    return docs.filter(model.score(col("text")) >= model.threshold)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the languages learned from the `lang` column.

    Text that is null or has no letters is dropped. A null `lang` is allowed, and duplicate rows are
    kept or dropped together. If no language can be learned, all text containing a letter is kept.
    """
    model = LanguageLearner().fit(docs.filter(~held_out()))
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    return docs.filter(model.identify(col("text"))["score"] >= MIN_LANGUAGE_SCORE)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id per near-duplicate group (five-word shingles, 0.8 similarity threshold).

    Rows that share an id are deduplicated. Rows with no id or no words never count as duplicates.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains a `benchmark` passage, regardless of id. Null text is kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its sequence position and 16-bit token `ids`.

    All rows are packed, including duplicates. Null or empty text yields only the end token.
    """
    vocabulary = Vocabulary.load(TOKENIZER, END_ID)
    return pack_pieces(
        tokenize_and_chunk(docs, vocabulary, SEQUENCE_TOKENS, 2), SEQUENCE_TOKENS
    )


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result in the shared directory."""
    df = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        df = materialize(stage(spark, df, sf_dir), name)
    return df


def run_or_resume_stages(
    spark: SparkSession, sf_dir: str, work: str
) -> dict[str, DataFrame]:
    """Return each stage's output by name, skipping stages already checkpointed in `work`.

    A checkpoint is reused only if its input is unchanged, so modifying any input table file reruns
    all stages. Code changes are not detected: use a new directory after changing a stage.
    """
    table_names = ("documents", "labels", "benchmark")
    lineage = {
        "tables": {name: fingerprint(spark, sf_dir, name) for name in table_names}
    }
    df, results = read_documents(spark, sf_dir), {}
    for name, stage in STAGES:
        store = Versions(spark, f"{work}/{name}")
        if (
            store.is_empty()
            or files.read_json(spark, f"{store.current()}/origin.json") != lineage
        ):
            with store.publish() as version_dir:
                stage(spark, df, sf_dir).write.parquet(f"{version_dir}/rows")
                files.write_json(spark, f"{version_dir}/origin.json", lineage)
        lineage = {"tables": lineage["tables"], "after": store.current()}
        df = results[name] = store.read("rows")
    return results


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn a raw corpus into training sequences."
    )
    parser.add_argument(
        "tables", help="folder that holds documents, labels and benchmark"
    )
    parser.add_argument("output", help="folder to publish in")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    results = run_or_resume_stages(spark, args.tables, f"{args.output}/stages")
    with Versions(spark, args.output).publish() as version_dir:
        assemble_sequences(results["packing"]).write.parquet(f"{version_dir}/sequences")
        row_counts = {name: df.count() for name, df in results.items()}
        files.write_json(spark, f"{version_dir}/rows.json", row_counts)


if __name__ == "__main__":
    main()
