"""Resumable pipeline from raw lines to flattened training datasets and reports."""

import hashlib
import json
import logging
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from longfolio.operators.counting import Tokenizers
from longfolio.operators.dictionary import DEFAULT_DICTIONARY, KeywordDictionary
from longfolio.plans import stages
from longfolio.plans.recipe import DEFAULT_RECIPE, Recipe
from longfolio.plans.report import write_split_reports
from longfolio.schema import PAPER_SCHEMA, PAPER_LINE_SCHEMA, POOLED_SPLITS
from longfolio.sources.codec import parse_lines
from longfolio.sources.filesystem import FileSystem, validate_no_path_overlap
from longfolio.sources.lines import read_lines
from longfolio.sources.sets import locate_dataset

# Stages in execution order, mapped to their output paths relative to the output root.
STAGE_OUTPUTS = {
    "count": "counted",
    "select": f"{stages.SELECTED_DATASET}.txt",
    "split": "splits",
    "flatten": "processed/basic",
    "report": "analysis",
}
STAGES = tuple(STAGE_OUTPUTS)

logger = logging.getLogger(__name__)


@dataclass
class ResumableCuration:
    """A curation pipeline in which each stage reads upstream output under ``output_root``.

    Each stage has a completion marker in ``_stages``. The marker is cleared before the stage writes
    and afterwards records a digest of its input and settings. A stage is considered finished only
    while that digest matches, so partial output is never read and changing a setting reruns the
    stages that depend on it.

    ``lines`` has the columns ``file_name``, ``raw_line`` and optionally ``line_id``. ``sources``
    lists the paths it was read from.
    """

    lines: DataFrame
    sources: Sequence[str]
    output_root: str
    tokenizers: Tokenizers
    dictionary: KeywordDictionary = DEFAULT_DICTIONARY
    recipe: Recipe = DEFAULT_RECIPE

    def __post_init__(self):
        self._spark = self.lines.sparkSession
        self._fs = FileSystem(self._spark, self.output_root)
        outputs = [f"{self.output_root}/{output}" for output in STAGE_OUTPUTS.values()]
        validate_no_path_overlap(self._spark, self.sources, *outputs)
        recipe = self.recipe
        settings = {
            "count": (self._input_fingerprint(), dict(self.tokenizers)),
            "select": (
                self.dictionary.fingerprint(),
                recipe.budget,
                recipe.papers,
                recipe.seed,
            ),
            "split": (recipe.train_share, recipe.val_share_of_rest, recipe.seed),
        }
        self._digests = {
            stage: hashlib.sha256(repr(settings.get(stage)).encode()).hexdigest()
            for stage in STAGES
        }

    @classmethod
    def from_files(
        cls, spark: SparkSession, data_root: str, output_root: str, *args, **kwargs
    ) -> "ResumableCuration":
        """Create a pipeline that reads ``val.txt`` and ``test.txt`` under ``data_root``."""
        sources = [locate_dataset(spark, data_root, name) for name in POOLED_SPLITS]
        return cls(read_lines(spark, sources), sources, output_root, *args, **kwargs)

    def run(self) -> list[str]:
        """Run the pending stages and return their names."""
        markers = self._valid_markers()
        pending = list(STAGES[len(markers) :])
        for stage in pending:
            markers.append(self._execute(stage, markers))
        return pending

    def run_stage(self, stage: str) -> None:
        """Run one stage, even if it has already finished, and invalidate downstream stages."""
        markers = self._valid_markers()
        stage_index = STAGES.index(stage)
        if len(markers) < stage_index:
            raise RuntimeError(
                f"{stage} needs the unfinished stage {STAGES[len(markers)]}"
            )
        self._execute(stage, markers[:stage_index])

    def finished_stages(self) -> list[str]:
        """Return the names of the stages that a run would skip."""
        return list(STAGES[: len(self._valid_markers())])

    def _execute(self, stage: str, upstream_markers: list[dict]) -> dict:
        logger.info("Running the %s stage under %s", stage, self.output_root)
        if self._fs.exists(self._marker_path(stage)):
            self._fs.write_text(self._marker_path(stage), "{}")
        self._jobs()[stage]()
        marker = {
            "basis": self._basis(stage, upstream_markers),
            "run": uuid.uuid4().hex,
        }
        self._fs.write_text(self._marker_path(stage), json.dumps(marker))
        return marker

    def _jobs(self) -> dict[str, Callable[[], object]]:
        spark = self._spark
        root = self.output_root
        recipe = self.recipe
        splits_root = f"{root}/{STAGE_OUTPUTS['split']}"
        return {
            "count": self._count,
            "select": lambda: stages.run_select(
                spark, root, dictionary=self.dictionary, recipe=recipe
            ),
            "split": lambda: stages.run_split(spark, root, recipe),
            "flatten": lambda: stages.run_flatten(spark, splits_root, root),
            "report": lambda: write_split_reports(
                spark, splits_root, root, self.tokenizers
            ),
        }

    def _count(self) -> None:
        schema = PAPER_SCHEMA if "line_id" in self.lines.columns else PAPER_LINE_SCHEMA
        papers = parse_lines(self.lines, schema).drop("file_name")
        stages.write_counted(
            stages.count_paper_tokens(papers, self.tokenizers), self.output_root
        )

    def _valid_markers(self) -> list[dict]:
        """Return completion markers in stage order, stopping at the first unfinished stage."""
        markers = []
        for stage, output in STAGE_OUTPUTS.items():
            path = self._marker_path(stage)
            if not (
                self._fs.exists(path)
                and self._fs.exists(f"{self.output_root}/{output}")
            ):
                break
            marker = json.loads(self._fs.read_bytes(path))
            if marker.get("basis") != self._basis(stage, markers):
                break
            markers.append(marker)
        return markers

    def _basis(self, stage: str, upstream_markers: list[dict]) -> list[str]:
        return [self._digests[stage], *(marker["run"] for marker in upstream_markers)]

    def _marker_path(self, stage: str) -> str:
        return f"{self.output_root}/_stages/{stage}.json"

    def _input_fingerprint(self) -> int | None:
        """Hash the input file paths, sizes and modification times without reading file contents."""
        files = self._spark.read.format("binaryFile").load(list(self.sources))
        return files.selectExpr(
            "bit_xor(xxhash64(path, length, modificationTime))"
        ).first()[0]
