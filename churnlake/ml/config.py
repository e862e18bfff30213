"""Training configuration: model family, hyperparameters, input columns and holdout split."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from pathlib import Path
from typing import Any

from churnlake.config import PRESETS_DIR, read_settings
from churnlake.operators.evaluation import QUALITY_GATE_THRESHOLDS
from churnlake.schemas import FEATURE_NAMES

# Listed in order of preference for breaking ties. The last three are presets of one algorithm.
FAMILIES = (
    "logistic_regression",
    "decision_tree",
    "random_forest",
    "boost_fixed",
    "boost_balanced",
    "boost_best_f1",
)


@dataclass(frozen=True)
class TrainingConfig:
    """Training configuration for one model. Configuration files use these field names as keys.

    Empty ``features`` selects all numeric and string columns except the key and the label.
    ``classes`` are the label values for retained and churned customers; rows with other values are excluded.
    ``max_train_rows`` limits the fit to a reproducible stratified sample of the training rows.
    Every example is still split, scored and evaluated.
    """

    family: str
    settings: Mapping[str, Any] = field(default_factory=dict)
    features: Sequence[str] = FEATURE_NAMES
    key: str = "customer_id"
    label: str = "churned"
    classes: Sequence[int | str] = (0, 1)
    test_size: float = 0.2
    seed: int = 42
    max_train_rows: int | None = None
    thresholds: Mapping[str, float] = field(
        default_factory=QUALITY_GATE_THRESHOLDS.copy
    )
    tags: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        _validate_family(self.family)
        if len(set(self.classes)) != 2:
            raise ValueError(f"A churn label has two classes, not {self.classes}")
        if self.max_train_rows is not None and self.max_train_rows < 1:
            raise ValueError(f"A fit needs at least one row, not {self.max_train_rows}")

    @classmethod
    def from_file(cls, path: Path | str) -> "TrainingConfig":
        """Read a configuration file."""
        return cls(**read_settings(path))

    @classmethod
    def preset(cls, family: str, **settings: Any) -> "TrainingConfig":
        """Load the bundled preset for a model family, applying ``settings`` as overrides."""
        config = cls.from_file(get_preset_path(family))
        return replace(config, settings={**config.settings, **settings})


def get_preset_path(family: str) -> Path:
    """Return the path of the bundled preset for a model family."""
    _validate_family(family)
    return PRESETS_DIR / f"{family}.toml"


def _validate_family(family: str) -> None:
    if family not in FAMILIES:
        raise ValueError(
            f"Unknown model family {family!r}; choose from {', '.join(FAMILIES)}"
        )
