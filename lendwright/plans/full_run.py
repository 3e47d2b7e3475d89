"""The end-to-end pipeline, from delivered CSV files to scores and the submission, in three stages.

The stages share state only through the warehouse, and each can also be run independently.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from lendwright.functions.risk import BASE_POLICY, RiskPolicy
from lendwright.model.forest import DEFAULT_FOREST_SETTINGS, ForestSettings
from lendwright.plans.feature_store import build_feature_table
from lendwright.plans.staging import INFERRED_TYPES, Typing, stage_delivery
from lendwright.plans.training import train_and_submit
from lendwright.sources.warehouse import Version, Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FullRun:
    """A pipeline run over ``deliveries``, ordered oldest first. The optional attributes are passed to the stages."""

    run_id: str
    deliveries: Sequence[str]
    settings: ForestSettings = DEFAULT_FOREST_SETTINGS
    policy: RiskPolicy = BASE_POLICY
    typing: Typing = INFERRED_TYPES
    single_file: bool = False

    def execute(self, warehouse: Warehouse) -> list[str]:
        """Start or resume the run at its first unfinished stage, and return the names of the stages executed."""
        stages = {
            "staging": self._stage_files,
            "features": self._build_features,
            "training": self._train,
        }
        state_key = f"runs/{self.run_id}"
        run_state = (
            warehouse.current(state_key).notes
            if warehouse.exists(state_key)
            else {"run": repr(self), "finished": []}
        )
        if run_state["run"] != repr(self):
            raise ValueError(
                f"Run {self.run_id} had other files or settings; give a changed run a new id."
            )
        pending_stages = [name for name in stages if name not in run_state["finished"]]
        for name in pending_stages:
            log.info("Run %s: %s.", self.run_id, name)
            stages[name](warehouse)
            run_state["finished"].append(name)
            warehouse.commit(state_key, Version(state_key, notes=run_state))
        return pending_stages

    def _stage_files(self, warehouse: Warehouse) -> None:
        for folder in self.deliveries:
            stage_delivery(folder, warehouse, self.typing)

    def _build_features(self, warehouse: Warehouse) -> None:
        build_feature_table(warehouse, warehouse)

    def _train(self, warehouse: Warehouse) -> None:
        train_and_submit(
            warehouse, warehouse, self.settings, self.policy, self.single_file
        )
