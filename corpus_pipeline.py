"""From raw documents to token ids: filter, deduplicate, mix and encode a corpus.

Each stage consumes the previous stage's output. All but the last preserve the schema, so any
stage's output is a corpus that can be stored, inspected or resumed from.

No stage truncates text, and empty input produces empty output. Extra columns pass through
unchanged, unless they share a name with one of the three columns that the last stage writes.
"""

import argparse
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from cartwake.llm.corpus import table
from cartwake.llm.dedup.groups import drop_near_duplicates
from cartwake.llm.language import filter_known_languages, train_language_model
from cartwake.llm.mixing import mix_sources
from cartwake.llm.pieces.codec import encode_texts
from cartwake.llm.pieces.vocabulary import load_vocabulary
from cartwake.llm.queries import MIX_CONFIG, toxicity_model
from cartwake.llm.toxicity.classifier import drop_toxic
from cartwake.scratch import require_shared_dir, new_scratch_dir, temporary_steps
from cartwake.session import build_session
from cartwake.sources import files

_ATTEMPT, _FINISHED = "attempt-", "_SUCCESS"


class StageResult(NamedTuple):
    """A stage's output `rows` and the `folder` they are stored in."""

    name: str
    folder: str
    rows: DataFrame


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the corpus's labels.

    Only the text is classified. Null and empty texts are kept, as are duplicate non-toxic rows.
    """
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_unknown_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or match none of the languages in `lang`.

    Rows with a null `lang` are excluded from training but still classified. Duplicates are kept.
    """
    return filter_known_languages(docs, train_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents whose five-word shingles have a similarity of 0.8 or more.

    Each group keeps one row with the lowest id (nulls last), even if that row has exact
    duplicates. Texts without words are never grouped.
    """
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave the sources according to `MIX_CONFIG`, sampling each document at most twice.

    Documents without words are dropped. Null is treated as a separate source, and duplicate rows
    as separate documents.
    """
    return mix_sources(docs, MIX_CONFIG)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize with merge dropout, replacing `text` with `token_ids`, `n_tokens` and `lossless`.

    Null text yields null ids and empty text an empty array. Duplicate rows get identical ids.
    """
    return encode_texts(docs, load_vocabulary()).drop("text")


STAGES = [
    ("toxicity", remove_toxic),
    ("language_id", remove_unknown_languages),
    ("near_dedup", remove_near_duplicates),
    ("mixing", mix),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a corpus's `documents`, storing each result in the shared directory."""
    return run_stages(spark, sf_dir, new_scratch_dir(spark, "corpus"))[-1].rows


def run_stages(spark: SparkSession, sf_dir: str, output: str) -> list[StageResult]:
    """Run the stages not yet completed in `output`, so that an interrupted run can be resumed.

    Each attempt writes to a new directory under `output/<stage>`, and incomplete attempts are
    ignored. Running a stage reruns all downstream stages. Use a new `output` if the corpus changes.
    """
    docs = table(spark, sf_dir, "documents")
    results = []
    resuming = True
    for name, stage in STAGES:
        folder = (
            _find_completed_attempt(spark, f"{output}/{name}") if resuming else None
        )
        if folder is None:
            resuming = False
            folder = _next_attempt_dir(spark, f"{output}/{name}")
            with temporary_steps():
                stage(spark, docs, sf_dir).write.parquet(folder)
            files.touch(spark, f"{folder}/{_FINISHED}")
        docs = spark.read.parquet(folder)
        results.append(StageResult(name, folder, docs))
    return results


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline, and print each stage's row count and output directory."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="folder for the results of the stages")
    args = parser.parse_args(argv)
    spark = build_session("corpus-pipeline")
    require_shared_dir(spark, args.output)
    for result in run_stages(spark, args.corpus, args.output):
        print(result.name, result.rows.count(), result.folder, sep="\t")


def _find_completed_attempt(spark: SparkSession, folder: str) -> str | None:
    latest_attempt_dir = f"{folder}/{_ATTEMPT}{_attempts(spark, folder)}"
    return (
        latest_attempt_dir
        if files.exists(spark, f"{latest_attempt_dir}/{_FINISHED}")
        else None
    )


def _next_attempt_dir(spark: SparkSession, folder: str) -> str:
    return f"{folder}/{_ATTEMPT}{_attempts(spark, folder) + 1}"


def _attempts(spark: SparkSession, folder: str) -> int:
    return max(map(int, files.names(spark, folder, _ATTEMPT)), default=0)


if __name__ == "__main__":
    main()
