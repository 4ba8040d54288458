"""Five-stage pipeline that turns raw documents into packed training sequences."""

from pyspark.sql import DataFrame, SparkSession

from mulescope.llm import stages
from mulescope.llm.queries import read_table
from mulescope.plans.scratch import materialize

STAGES = [
    ("language_id", stages.keep_known_languages),
    ("quality", stages.keep_good_quality),
    ("near_duplicates", stages.keep_one_per_class),
    ("mixing", stages.mix_domains),
    ("packing", stages.pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
