"""Settings that define what the engine computes.

Every value that shapes a feature, a label, a weight or a default lives here,
in one frozen object, so that a caller can change one championship's rules
without touching the jobs.  The defaults describe the current rules of the
championship the models were designed for.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Upper-cased words that mark a retirement when found inside a result status.
DNF_WORDS: tuple[str, ...] = (
    "ACCIDENT",
    "BRAKES",
    "COLLISION",
    "ELECTRICAL",
    "ENGINE",
    "GEARBOX",
    "HYDRAULICS",
    "MECHANICAL",
    "OVERHEATING",
    "POWER UNIT",
    "RETIRED",
    "SUSPENSION",
)

# Training weight per season: recent seasons count more; any other year 0.4.
RECENCY_WEIGHTS: dict[int, float] = {
    2022: 0.2,
    2023: 0.3,
    2024: 0.5,
    2025: 0.8,
    2026: 1.0,
}

# The thirteen model features, in model order.
FEATURES: tuple[str, ...] = (
    "grid_position",
    "quali_gap_to_pole",
    "rolling_avg_finish_3",
    "rolling_dnf_rate_3",
    "constructor_rank",
    "circuit_type",
    "adaptation_score",
    "pit_stop_count",
    "overtake_difficulty",
    "driver_circuit_avg_pos",
    "is_wet_race",
    "avg_air_temp",
    "avg_humidity",
)

# Columns that describe the race's own outcome; a model must never see them.
LEAKAGE_COLUMNS: tuple[str, ...] = (
    "final_position",
    "points",
    "top3",
    "is_dnf",
    "fastest_lap_s",
)

# A race is one round of one season of one championship.
RACE_KEY: tuple[str, ...] = ("series_id", "year", "round")


@dataclass(frozen=True)
class Rules:
    """Championship rules and feature defaults."""

    as_of: str = "2026-07-01T00:00:00Z"
    reset_year: int = 2026
    reset_year_weight: float = 1.0
    other_year_weight: float = 0.4
    recency_weights: dict = field(default_factory=lambda: dict(RECENCY_WEIGHTS))
    recency_default: float = 0.4
    dnf_words: tuple = DNF_WORDS
    podium_size: int = 3
    form_window: int = 3
    default_circuit_type: int = 1
    default_overtake_difficulty: float = 0.5
    default_circuit_avg: float = 10.0
    dry_is_wet: float = 0.0
    dry_air_temp: float = 25.0
    dry_humidity: float = 50.0
    band_z: float = 1.644854
    band_sigma: float = 0.015
    null_grid_as: float = 20.0


@dataclass(frozen=True)
class MemberSettings:
    """Boosted-tree settings of one model member."""

    trees: int = 300
    depth: int = 4
    step: float = 0.03
    row_sampling: float = 0.8
    feature_sampling: float = 0.8
    min_node: float = 1.0
    seed: int = 42

    def as_map(self) -> dict[str, float]:
        return {
            "trees": float(self.trees),
            "depth": float(self.depth),
            "step": float(self.step),
            "row_sampling": float(self.row_sampling),
            "feature_sampling": float(self.feature_sampling),
            "min_node": float(self.min_node),
        }

    @staticmethod
    def from_map(values: dict, seed: int = 42) -> "MemberSettings":
        return MemberSettings(
            trees=int(values["trees"]),
            depth=int(values["depth"]),
            step=float(values["step"]),
            row_sampling=float(values["row_sampling"]),
            feature_sampling=float(values["feature_sampling"]),
            min_node=float(values["min_node"]),
            seed=seed,
        )


@dataclass(frozen=True)
class TrainingPlan:
    """How much search and validation a training run does.

    The defaults are the full search.  ``trees_cap`` bounds the number of
    trees of every fit, for interactive runs on small machines; ``None``
    keeps the settings as drawn.
    """

    folds: int = 5
    trials: int = 50
    seed: int = 42
    trees_cap: int | None = None
    parallelism: int = 4

    def trees(self, wanted: int) -> int:
        return wanted if self.trees_cap is None else min(wanted, self.trees_cap)


DEFAULT_RULES = Rules()
