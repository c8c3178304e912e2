"""Build training records from raw documents: filter, deduplicate, decontaminate, mix and tokenise.

Each stage takes the Spark session, the previous stage's output, and the directory containing the ``labels`` and
``benchmark`` tables. All stages but the last return a subset of the input rows with the input schema, regardless of
column names. Every stage processes the full text, treats null text as empty, and accepts an empty DataFrame.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayline.execution import materialize
from quayline.llm.decontamination import drop_contaminated
from quayline.llm.jaccard_join import drop_near_duplicates
from quayline.llm.mixing import build_balanced_recipe, mix_sources
from quayline.llm.queries import (
    TOXICITY_HELD_OUT,
    read,
    read_training_labels,
    write_and_summarize_token_records,
)
from quayline.llm.toxicity import drop_toxic
from quayline.session import build_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents at or above their language's toxicity threshold. Duplicate and null-id rows are also scored."""
    return drop_toxic(
        docs, read_training_labels(spark, sf_dir, "toxic", TOXICITY_HELD_OUT)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster. Every output row has a unique id."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop every row whose text overlaps a benchmark item."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample the largest sources to retain 80% of the text, and interleave the remaining documents."""
    return mix_sources(docs, build_balanced_recipe(docs))


def write_records(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write a token record for each row with an id to a new ``folder``, then read the records back and summarise them.

    Records preserve the documents' storage order, which is set by the mixing stage.
    """
    file_name = F.input_file_name()
    storage_order = [
        F.length(file_name),
        file_name,
        F.input_file_block_start(),
        F.monotonically_increasing_id(),
    ]
    return write_and_summarize_token_records(docs, storage_order, folder)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix),
    ("token_records", write_records),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result to shared storage.

    Token records are written to the new directory ``output``, or to the shared scratch directory by default.
    """
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        stage_kwargs = {"folder": output} if stage is write_records else {}
        docs = materialize(stage(spark, docs, sf_dir, **stage_kwargs))
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the token records")
    arguments = parser.parse_args()
    records = run(build_session(), arguments.data, arguments.output)
    records.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()
