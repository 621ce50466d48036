"""Save and load any fitted model in Spark ML format. A complete model stays available during an overwrite."""

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.util import DefaultParamsReader
from pyspark.sql import SparkSession

from cardsift.operators.forest import InvalidModelError
from cardsift.sources.folders import (
    list_data_files,
    new_staging_path,
    remove_atomically,
)
from cardsift.sources.storage import Path, require


def commit_pipeline(root: Path, staging_path: Path) -> None:
    """Commit the pipeline in ``staging_path`` to ``root``. Its stage names must not collide with existing ones.

    MLlib resolves stages from the first metadata file. The new stages and metadata are therefore added before the
    old ones are removed, so readers see either the old or the new pipeline even if the commit is interrupted.
    """
    old_entries = root.glob("metadata/[^_.]*") + root.glob("stages/*")
    for stage in staging_path.glob("stages/*"):
        (staging_path / stage).move_to(root / stage)
    [metadata_file] = list_data_files(staging_path / "metadata")
    (staging_path / f"metadata/{metadata_file}").move_to(
        root / f"metadata/part-{staging_path.location.rpartition('/')[2]}"
    )
    for name in old_entries:
        remove_atomically(root, name)


def save_pipeline(spark: SparkSession, model: PipelineModel, location: str) -> None:
    """Save a pipeline with MLlib's native writer, replacing any existing pipeline."""
    root = Path(spark, location)
    if {stage.uid for stage in model.stages} & {
        name.partition("_")[2] for name in root.glob("stages/*")
    }:
        # A refitted stage keeps its UID, so nest the pipeline to avoid colliding with the existing stage folder.
        model = PipelineModel([PipelineModel(model.stages)])
    staging_path = new_staging_path(root)
    model.write().session(spark).save(staging_path.location)
    commit_pipeline(root, staging_path)


def load_fitted_model(spark: SparkSession, location: str) -> Transformer:
    """Load the fitted model or pipeline at ``location``. Python stage classes must be importable."""
    path = require(spark, location, "model")
    try:
        model = DefaultParamsReader.loadParamsInstance(path.location, spark)
    except (
        Py4JError,
        PySparkException,
        ImportError,
        AttributeError,
        LookupError,
        TypeError,
        ValueError,
    ) as error:
        raise InvalidModelError(f"{location} cannot be loaded: {error}") from error
    if not isinstance(model, Transformer):
        raise InvalidModelError(
            f"{location} holds a {type(model).__name__}, which has not been fitted"
        )
    return model
