"""A training corpus from raw documents, stage by stage.

Documents that fail the quality rules go, one of each group of near-duplicates stays,
documents with benchmark items go, the rest is mixed to target shares and dealt to shards.
Every stage takes the session, the documents that its predecessor kept, and the folder with
the other tables.
"""

from pyspark.sql import DataFrame, SparkSession

from sparkwell.llm import stages
from sparkwell.session import scratch_dir

STAGES = [
    ("quality rules", stages.good_documents),
    ("near-duplicates", stages.distinct_documents),
    ("benchmark decontamination", stages.clean_documents),
    ("mixing", stages.mixed_documents),
    ("sharding", stages.sharded_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each result is written before the next."""
    place = scratch_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{place}/{number}")
        docs = spark.read.parquet(f"{place}/{number}")
    return docs
