"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept, as they were
written, so a stopped run has lost one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starforge.llm.lines import keep_first_lines
from starforge.llm.near_copies import keep_one_of_near_copies
from starforge.llm.packing import pack_corpus
from starforge.llm.passages import cut_repeated_passages
from starforge.llm.quality import keep_good_documents
from starforge.sources.storage import freeze, read_source


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", keep_first_lines),
    ("near-copy dedup", keep_one_of_near_copies),
    ("substring dedup", cut_repeated_passages),
    ("packing", pack_corpus),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of `folder`; returns the packed pieces."""
    docs = read_source(spark, folder, "documents")
    for name, stage in STAGES:
        docs = freeze(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
