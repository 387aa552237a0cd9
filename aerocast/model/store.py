"""Saved models that are replaced in one step while others read them.

A store is a folder of numbered versions. A new version is written aside and gets its name only when it is complete, so
readers always find a whole model, and a run that breaks off leaves the one before in force. Earlier versions stay, since
running jobs may still load them.
"""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from aerocast.session import run_folder
from aerocast.sources import files

_VERSION = "version="


def versions(spark: SparkSession, store: str) -> list[int]:
    return sorted(int(name.removeprefix(_VERSION)) for name in files.subfolders(spark, store) if name.startswith(_VERSION))


def save_version(spark: SparkSession, model: PipelineModel, store: str) -> int:
    """Make ``model`` the newest version of ``store``; returns its number."""
    aside = os.path.join(run_folder(spark, "new-model"), "model")
    model.save(aside)
    version = max(versions(spark, store), default=0) + 1
    while not files.move(spark, aside, os.path.join(store, f"{_VERSION}{version}")):  # another run took the number
        version += 1
    return version


def load_model(spark: SparkSession, folder: str) -> PipelineModel:
    """The newest model of a store, or the one that ``folder`` itself holds."""
    known = versions(spark, folder)
    return PipelineModel.load(os.path.join(folder, f"{_VERSION}{known[-1]}") if known else folder)
