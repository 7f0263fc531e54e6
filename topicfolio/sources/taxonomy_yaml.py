"""Taxonomy nodes from YAML files: each file is a list of node mappings.

Files are read whole, one row per file, and parsed with ``yaml.safe_load``
inside the tasks (``mapInPandas``), so any number of files parse in
parallel.  Missing keys become NULL; list fields stay lists.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from topicfolio import schemas

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LIST_FIELDS = ("parents", "synonyms", "include_keywords", "exclude_keywords")


def _as_list(v):
    if v is None:
        return None
    if isinstance(v, (list, tuple)):
        return [None if x is None else str(x) for x in v]
    return [str(v)]


def _parse(batches):
    import yaml

    for pdf in batches:
        rows = []
        for text in pdf["value"]:
            for node in yaml.safe_load(text) or []:
                if not isinstance(node, dict):
                    continue
                level = node.get("level")
                rows.append({
                    "id": None if node.get("id") is None else str(node.get("id")),
                    "label": None if node.get("label") is None else str(node.get("label")),
                    "level": None if level is None else int(level),
                    **{f: _as_list(node.get(f)) for f in _LIST_FIELDS},
                })
        yield pd.DataFrame(rows, columns=[f.name for f in schemas.TAXONOMY_NODES.fields])


def scan_taxonomy_yaml(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path, wholetext=True).mapInPandas(_parse, schemas.TAXONOMY_NODES)
