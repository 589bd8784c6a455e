"""Path resolution and typed readers for job inputs."""

import re
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from playstrata import schema
from playstrata.model import SegmentationModel
from playstrata.operators.log import parse_log
from playstrata.personas import DEFAULT_CATALOGUE, Catalogue, Persona
from playstrata.sources import files, logs, models
from playstrata.sources.workspace import collect_small

# Default name of each input in a data folder. A table is a Parquet file or a folder of them.
DEFAULT_FILE_NAMES = {
    "log": "activity_log.parquet",
    "csv": "log_lines.parquet",
    "feed": "activity_feed.parquet",
    "requests": "profile_requests.parquet",
    "profiles": "player_profiles.parquet",
    "model": "saved_models.parquet",
    "previous_model": "saved_models.parquet",
    "personas": "personas.parquet",
    "franchises": "franchises.parquet",
}


@dataclass(frozen=True)
class Inputs:
    """Input paths for a job. An omitted path resolves to its default file name in ``folder``.

    ``model`` is a saved model or a registry table, and ``model_name`` selects the version or row.
    If it is omitted and ``folder`` has no model, it falls back to the default model path.
    ``players`` is a table written by ``score_log``. When it is set, reports read it instead of
    labelling the log again; it has no default file name.
    """

    folder: str | None = None
    log: str | None = None
    csv: str | None = None
    feed: str | None = None
    requests: str | None = None
    profiles: str | None = None
    model: str | None = None
    previous_model: str | None = None
    personas: str | None = None
    franchises: str | None = None
    players: str | None = None
    model_name: str = models.CURRENT

    def path(self, name: str) -> str:
        if getattr(self, name):
            return str(getattr(self, name))
        if not self.folder:
            raise ValueError(f"this job needs a {name} path or a data folder")
        return files.join_path(self.folder, DEFAULT_FILE_NAMES[name])


Data = str | Inputs


class InputTables:
    """The inputs of a job run. Each is opened lazily on first access and then reused."""

    def __init__(self, spark: SparkSession, data: Data):
        self.spark = spark
        self.inputs = data if isinstance(data, Inputs) else Inputs(folder=data)

    @cached_property
    def raw_log(self) -> DataFrame:
        return logs.read_raw_log(self.spark, self.inputs.path("log"))

    @cached_property
    def log(self) -> DataFrame:
        return parse_log(self.raw_log)

    @cached_property
    def csv_lines(self) -> DataFrame:
        return logs.read_lines(self.spark, self.inputs.path("csv"))

    @cached_property
    def feed(self) -> DataFrame:
        return self._read("feed", schema.FEED_SCHEMA)

    @cached_property
    def requests(self) -> DataFrame:
        return self._read("requests", schema.REQUEST_SCHEMA)

    @cached_property
    def profiles(self) -> DataFrame:
        return self._read("profiles", schema.PROFILE_SCHEMA)

    @cached_property
    def model_path(self) -> str:
        return self._find("model") or models.default_model_path(self.spark)

    @cached_property
    def named_model(self) -> tuple[str, SegmentationModel]:
        return models.load_named_model(
            self.spark, self.model_path, self.inputs.model_name
        )

    @property
    def model(self) -> SegmentationModel:
        return self.named_model[1]

    @cached_property
    def previous_model(self) -> SegmentationModel:
        path = self._find("previous_model") or self.model_path
        return models.load_model(self.spark, path, models.PREVIOUS)

    @cached_property
    def catalogue(self) -> Catalogue:
        """The catalogue from the personas table, or the default one if there is no such table."""
        if not self._find("personas"):
            return DEFAULT_CATALOGUE
        rows = collect_small(
            self._read("personas", schema.PERSONA_SCHEMA), "the personas table"
        )
        return {
            persona_id: Persona(name, action)
            for persona_id, name, action in sorted(rows)
        }

    @cached_property
    def franchises(self) -> dict[str, str]:
        """A mapping from each tracked franchise's name to its title pattern."""
        df = self._read("franchises", schema.FRANCHISE_SCHEMA)
        return dict(sorted(collect_small(df, "the franchises table")))

    def feed_stream(self, files_per_batch: int | None = None) -> DataFrame:
        return self._stream("feed", schema.FEED_SCHEMA, files_per_batch)

    def request_stream(self, files_per_batch: int | None = None) -> DataFrame:
        return self._stream("requests", schema.REQUEST_SCHEMA, files_per_batch)

    def _find(self, name: str) -> str | None:
        """Return an optional input's path, or ``None`` if it is unset and not in the folder."""
        if getattr(self.inputs, name):
            return self.inputs.path(name)
        in_folder = self.inputs.folder and files.exists(
            self.spark, self.inputs.path(name)
        )
        return self.inputs.path(name) if in_folder else None

    def _read(self, name: str, ddl: str) -> DataFrame:
        return self.spark.read.schema(ddl).parquet(self.inputs.path(name))

    def _stream(self, name: str, ddl: str, files_per_batch: int | None) -> DataFrame:
        path = self.inputs.path(name)
        reader = self.spark.readStream.schema(ddl)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if files.is_file(self.spark, path):
            # The file stream source requires a directory or glob, so wrap a single file in a glob.
            path = re.sub(r"([^/]+)$", r"{\1}", path)
        return reader.parquet(path)
